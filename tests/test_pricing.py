from decimal import Decimal

from pyspark.sql import functions as F

from farelake.operators import pricing


def test_forecast_and_verdict_golden_table(spark):
    rows = [(100.0, 0, Decimal("99.99")), (100.0, 0, Decimal("100.00")), (120.0, 1, Decimal("125.00")),
            (40.0, 0, Decimal("60.00")), (160.0, 1, Decimal("149.00")), (None, 0, Decimal("80.00"))]
    df = spark.createDataFrame(rows, "historical double, holiday int, quote decimal(12,2)").withColumn(
        "baseline", F.lit(100.0))
    out = (df.withColumn("pct", pricing.deviation(F.col("historical"), F.col("baseline")))
           .withColumn("fi", pricing.forecasted_increase(F.col("pct"), F.col("holiday")))
           .withColumn("opt", pricing.optimal_price(F.col("baseline"), F.col("fi")))
           .withColumn("verdict", pricing.verdict(F.col("quote"), F.col("opt"))))
    got = [(None if r.pct is None else round(r.pct, 6), None if r.fi is None else round(r.fi, 6), r.opt, r.verdict)
           for r in out.collect()]
    assert got == [(0.0, 0.0, Decimal("100.00"), "Good Deal"), (0.0, 0.0, Decimal("100.00"), "Not a Good Deal"),
                   (0.2, 0.3, Decimal("130.00"), "Good Deal"), (-0.6, -0.5, Decimal("50.00"), "Not a Good Deal"),
                   (0.6, 0.5, Decimal("150.00"), "Good Deal"), (None, None, None, None)]


def test_zero_baseline_gives_null_deviation(spark):
    df = spark.createDataFrame([(10.0, 0.0)], "p double, b double")
    assert df.select(pricing.deviation(F.col("p"), F.col("b"))).first()[0] is None
