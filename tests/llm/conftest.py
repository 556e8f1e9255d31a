import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def docs(spark):
    """Build a document table from texts; ids count from 0.  Extra columns carry names that the operators use inside."""

    def build(texts, first=0):
        rows = [(first + i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("x")).withColumn("base", F.lit(1)).withColumn("token", F.lit(2.0))

    return build
