"""Stage tables are deleted once a later one holds what is needed, and no other folder is."""

import os

from assocflow.workdir import collected_tables, cut_lineage, new_folder, remove_tables, store


def _local(path):
    return path.removeprefix("file:")


def test_only_collected_tables_are_removed(spark):
    earlier = new_folder(spark, "earlier")
    store(spark.range(3), "earlier", earlier)
    with collected_tables() as written:
        first = cut_lineage(spark.range(10), "first")
        second = cut_lineage(first.where("id > 6"), "second")
    cut_lineage(spark.range(2), "outside")
    assert len(written) == 2 and all(os.path.isdir(_local(p)) for p in written)
    remove_tables(spark, written[:-1])
    assert [os.path.isdir(_local(p)) for p in written] == [False, True]
    assert second.count() == 3 and spark.read.parquet(earlier).count() == 3
