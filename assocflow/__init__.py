"""assocflow: Spark-native preparation, modelling and evaluation of genetic-association tables.

The library turns a raw export of variant-trait associations into a cleaned modelling table,
numeric feature vectors and principal components, fits regression, classification and
clustering models, balances trait classes by synthetic oversampling, and scores hold-out
predictions.  Every step is a DataFrame job; rows never leave the cluster.
"""

__version__ = "0.1.0"
