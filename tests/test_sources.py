"""Source helpers: spreading single-split scans, and decoding of character references in links."""
from strata.sources.tables import spread


def test_spread_only_touches_scans_with_fewer_splits_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(wide, "id") is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    spread_out = spread(narrow, "id")
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(r[0] for r in spread_out.collect()) == list(range(1000))


def test_delimited_files_and_folder_inventory(spark, tmp_path):
    from strata.plans.landing import folder_inventory
    from strata.sources.delimited import read_delimited

    # Made-up landed files for the test.
    (tmp_path / "zz.data.1").write_text("series_id  \t year \tvalue\nA   \t2013\t  1.5\nB\t\t2\n")
    (tmp_path / "population.json").write_text("[]")
    df = read_delimited(spark, str(tmp_path / "zz.data.1"))
    assert df.columns == ["series_id", "year", "value"]
    assert [tuple(r) for r in df.collect()] == [("A   ", "2013", "  1.5"), ("B", None, "2")]
    inv = [(r["name"], r["source"]) for r in folder_inventory(spark, str(tmp_path)).collect()]
    assert inv == [("population.json", "population"), ("zz.data.1", "series")]
