import subprocess
import sys

from pyspark import cloudpickle

from strata.llm.decontamination import Passages
from strata.llm.toxicity import fit
from tests.llm.rows import documents


def test_broadcast_objects_load_without_the_package(spark, tmp_path):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, toxic int")
    scorer = fit(documents(spark, [(1, "bad words"), (2, "good words")]), labels)
    for i, value in enumerate([Passages([1], ["a passage of some words that is long enough"]), scorer._models()]):
        file = tmp_path / str(i)
        file.write_bytes(cloudpickle.dumps(value))
        code = f"from pyspark import cloudpickle; cloudpickle.load(open({str(file)!r}, 'rb')); import sys; assert 'strata' not in sys.modules"
        subprocess.run([sys.executable, "-I", "-c", code], check=True, cwd=tmp_path)
