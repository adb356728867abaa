"""Watch the fares of quoted flights and notify each traveller once when one is fetched at a lower price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.columns import utc_date
from farelake.operators.offers import flatten_offers, unpivot_fares
from farelake.operators.quotes import normalise_quotes, quote_route, validate_quotes
from farelake.sources.bronze import DOCUMENT_SCHEMA
from farelake.sources.layers import read_layer, table_exists
from farelake.streaming.jobs import file_stream, follow_quotes, new_arrivals
from farelake.streaming.sinks import BATCH_COLUMN, run_to_end, write_batch

FLIGHT = ["route", "fare_class", "currency_code", "travel_date"]
NOTICE_SCHEMA = ("quote_id bigint, route string, fare_class string, travel_date date, quoted_price decimal(12,2), "
                 "lower_price decimal(12,2), fetched_at timestamp, landed_at timestamp")
FLIGHT_SCHEMA = "route string, fare_class string, currency_code string, travel_date date"
QUOTED_SCHEMA = f"quote_id bigint, {FLIGHT_SCHEMA}, submitted_at timestamp, quoted_price decimal(12,2)"
QUOTED = ["quote_id", *FLIGHT, "submitted_at", "quoted_price"]
PRICE_SCHEMA = f"{FLIGHT_SCHEMA}, lower_price decimal(12,2), fetched_at timestamp, landed_at timestamp"
NOTICE_COLUMNS = [field.split()[0] for field in NOTICE_SCHEMA.split(", ")]


def landed_prices(docs: DataFrame) -> DataFrame:
    """One-way prices of each flight that were fetched and landed up to the day of travel."""
    offers = flatten_offers(docs, extra=("landed_at",)).where("one_way")
    prices = unpivot_fares(offers, ["route", "currency_code", "departure_date", "fetched_at", "landed_at"])
    in_time = F.greatest(utc_date("fetched_at"), utc_date("landed_at")) <= F.col("departure_date")
    return prices.where(in_time & F.col("price").isNotNull()).select(
        *FLIGHT[:3], F.col("departure_date").alias("travel_date"), F.col("price").alias("lower_price"), "fetched_at", "landed_at")


def first_lower_prices(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """For each quote, the lower price of its flight, class and currency, fetched after its submission, that landed first.

    Ties go to the lower price, then to the earlier fetch. Quotes without such a price, or without a currency, give no row.

    The quotes and prices of a popular flight are not paired one by one. Its prices are numbered from the
    latest fetch back and lie in blocks of 1, 2, 4, ... neighbours. The prices fetched after a submission
    fill one whole block for each binary digit 1 of their number. In a block ordered by price, a running
    minimum tells what landed first below the quote's price.
    """
    notice = F.struct("landed_at", "lower_price", "fetched_at")
    offered = prices.select(*FLIGHT, F.lit(None).cast(quotes.schema["quote_id"].dataType).alias("quote_id"), F.col("lower_price").alias("price"),
                            F.col("fetched_at").alias("at"), notice.alias("notice"), F.lit(True).alias("is_price"))
    asked = quotes.na.drop(subset=FLIGHT).select(*FLIGHT, "quote_id", F.col("quoted_price").alias("price"), F.col("submitted_at").alias("at"),
                                                 F.lit(None).cast(offered.schema["notice"].dataType).alias("notice"), F.lit(False).alias("is_price"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    flight = Window.partitionBy(*FLIGHT)
    newest = flight.orderBy(F.desc("at"), "is_price").rowsBetween(*so_far)
    counted = (asked.union(offered).withColumn("later", F.count_if("is_price").over(newest))
               .withColumn("prices", F.count_if("is_price").over(flight)).where("later > 0"))
    place = F.col("later") - F.col("is_price").cast("int")
    blocks = (counted.withColumn("place", place).withColumn("level", F.explode(F.sequence(F.lit(0), F.length(F.bin("prices")) - 1)))
              .withColumn("block", F.expr("shiftright(place, level)")).where((F.col("block") % 2 == 0) == F.col("is_price"))
              .withColumn("block", F.when(F.col("is_price"), F.col("block")).otherwise(F.col("block") - 1)))
    cheapest = Window.partitionBy(*FLIGHT, "level", "block").orderBy("price", "is_price").rowsBetween(*so_far)
    below = (blocks.select(*FLIGHT, "level", "block", "quote_id", "price", "is_price", F.min("notice").over(cheapest).alias("notice"))
             .where(~F.col("is_price") & F.col("notice").isNotNull()))
    return (below.groupBy("quote_id", *FLIGHT, F.col("price").alias("quoted_price")).agg(F.min("notice").alias("notice"))
            .select("quote_id", *FLIGHT, "quoted_price", "notice.*").select(*NOTICE_COLUMNS))


def watch_prices(spark: SparkSession, quotes: str, quote_schema: StructType, documents: str, airports: DataFrame,
                 folder: str, max_files: int | None = None) -> str:
    """Follow quotes and landed documents and write one notice for each quote whose flight became cheaper.

    Three streams, each with its own checkpoint under ``folder``: the valid quotes, each on its first
    arrival; the prices of landed documents; and the notices. The last one follows the tables that the others
    write. For the flights that a batch touches, it matches all quotes that have no notice yet with all prices, so
    that a late quote still meets the prices that landed before it. Quotes and prices are kept in these tables
    and not in the memory of a stream. Redeliveries, documents that land twice and restarts neither add nor lose
    a notice. Documents arrive in the order of their landing, so the first price found for a quote is final.

    Returns the path of the notices. Calling again with the same folder continues.
    """
    asked, fetched, notices = f"{folder}/quotes", f"{folder}/prices", f"{folder}/notices"

    def keep_quotes(batch: DataFrame, batch_id: int) -> None:
        valid = validate_quotes(normalise_quotes(new_arrivals(batch)), airports).where("valid")
        write_batch(quote_route(valid).withColumnRenamed("price", "quoted_price").select(*QUOTED), asked, batch_id)

    follow_quotes(spark, quotes, quote_schema, keep_quotes, f"{folder}/quotes_checkpoint", max_files)

    def keep_prices(batch: DataFrame, batch_id: int) -> None:
        write_batch(landed_prices(batch), fetched, batch_id)

    run_to_end(file_stream(spark, documents, DOCUMENT_SCHEMA, max_files).writeStream.foreachBatch(keep_prices)
               .option("checkpointLocation", f"{folder}/prices_checkpoint"))

    def notify(batch: DataFrame, batch_id: int) -> None:
        touched = batch.distinct()
        waiting = read_layer(spark, asked, schema=QUOTED_SCHEMA).join(touched, FLIGHT, "left_semi")
        if table_exists(spark, notices):
            told = read_layer(spark, notices).where(F.col(BATCH_COLUMN) < int(batch_id))
            waiting = waiting.join(told.select("quote_id"), "quote_id", "left_anti")
        prices = read_layer(spark, fetched, schema=PRICE_SCHEMA).join(touched, FLIGHT, "left_semi")
        write_batch(first_lower_prices(waiting, prices), notices, batch_id)

    flights = [file_stream(spark, path, spark.createDataFrame([], schema).schema, max_files).select(*FLIGHT)
               for path, schema in ((asked, QUOTED_SCHEMA), (fetched, PRICE_SCHEMA))]
    run_to_end(flights[0].union(flights[1]).writeStream.foreachBatch(notify).option("checkpointLocation", f"{folder}/notices_checkpoint"))
    return notices
