"""Reports follow the delivered files, and texts must match whole."""

from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.functions.dates import parse_payment_date
from tests.conftest import tables


def test_ledger_follows_added_files(spark, workdir):
    lines = spark.read.parquet(f"{tables('sf0.001')}/payment_lines.parquet")
    half = F.col("line_no") % 2
    target = f"{workdir}/payment_lines.parquet"
    lines.where(half == 0).write.parquet(target)
    before = jobs.payment_ledger(spark, workdir).count()
    lines.where(half == 1).write.mode("append").parquet(target)
    after = jobs.payment_ledger(spark, workdir).count()
    assert before < after == jobs.payment_ledger(spark, tables("sf0.001")).count()


def test_dates_match_whole_texts(spark):
    made_up = spark.createDataFrame([("1/2/09 6:17",), ("1/2/09 6:17\n",), ("1/2/09 6:17\r",)], "text string")
    assert [r[0] is None for r in made_up.select(parse_payment_date(F.col("text"))).collect()] == [False, True, True]
