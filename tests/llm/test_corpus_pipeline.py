import corpus_pipeline
from strata.sources.tables import read_source


def test_every_stage_works_on_what_the_last_one_kept(spark, small_dir):
    docs = read_source(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns, name
    assert 0 < docs.count() < before
    assert corpus_pipeline.run(spark, small_dir).count() > 0
