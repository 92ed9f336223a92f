"""Landed pages of the incremental export.

A page carries three record arrays (tickets, and sideloaded users and metric
sets) plus its own cursor URL and the next one. Pages land as files, one row
per page; a page's ``page_seq`` is its fetch order and a record's position in
its array is ``page_pos``, so ``(page_seq, page_pos)`` orders arrivals exactly
like the flat version logs.

Pages are read with a declared schema and checked before use: a page without
a ``tickets`` array (or one that does not parse) is quarantined, and jobs
that must not run on partial data refuse to continue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens.schemas import EXPORT_PAGE, SLIM_EXPORT_PAGE
from supportlens.session import ensure_checkpoint_dir

CORRUPT = "_corrupt_record"


def _as_text(kind: T.DataType) -> T.DataType:
    """A page's type with the objects inside its records as JSON text, which accepts any value."""
    if not isinstance(kind, T.ArrayType) or not isinstance(kind.elementType, T.StructType):
        return kind
    fields = [
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.StructType) else f.dataType)
        for f in kind.elementType.fields
    ]
    return T.ArrayType(T.StructType(fields))


def _typed_records(array: str, kind: T.DataType) -> Column:
    """The records with their objects parsed; values that are no objects become NULL."""

    def typed(record: Column) -> Column:
        fields = []
        for f in kind.elementType.fields:
            value = record[f.name]
            if isinstance(f.dataType, T.StructType):
                value = F.when(value.startswith("{"), F.from_json(value, f.dataType))
            fields.append(value.alias(f.name))
        return F.when(record.isNotNull(), F.struct(*fields))

    return F.transform(F.col(f"page.{array}"), typed).alias(array)


def _pages_of_documents(documents: DataFrame, schema: T.StructType) -> DataFrame:
    """Pages from whole JSON documents (``value``), batch or stream."""
    parsed = T.StructType(
        [T.StructField(f.name, _as_text(f.dataType)) for f in schema.fields] + [T.StructField(CORRUPT, T.StringType())]
    )
    page = F.from_json("value", parsed, {"columnNameOfCorruptRecord": CORRUPT})
    in_name = F.regexp_extract(F.col("_metadata.file_name"), r"(\d+)", 1)
    pages = documents.select(page.alias("page"), F.when(in_name != "", in_name.cast("long")).alias("in_name"))
    columns = [
        _typed_records(f.name, f.dataType) if isinstance(f.dataType, T.ArrayType) else F.col(f"page.{f.name}")
        for f in schema.fields
        if f.name != "page_seq"
    ]
    page_seq = F.coalesce("page.page_seq", "in_name").alias("page_seq")
    return pages.select(page_seq, *columns, F.col(f"page.{CORRUPT}"))


def read_export_pages(spark: SparkSession, path: str, fmt: str = "parquet", free_text: bool = True) -> DataFrame:
    """Reads landed pages with the declared page schema.

    ``fmt`` is ``parquet`` (one row per page) or ``json`` (one JSON document per
    file). JSON documents that do not parse keep their text in
    ``_corrupt_record`` so validation can flag them; a JSON page without its
    own ``page_seq`` takes the first number in its file name. A rating or
    duration that is no object reads as NULL. Without ``free_text`` tickets
    lack subject and description.
    """
    schema = EXPORT_PAGE if free_text else SLIM_EXPORT_PAGE
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return _pages_of_documents(spark.read.text(path, wholetext=True), schema)


def stream_export_pages(spark: SparkSession, path: str, fmt: str = "parquet", pages_per_batch: int = 1000) -> DataFrame:
    """The pages without free text as a stream of landed files, read as ``read_export_pages`` reads them."""
    source = spark.readStream.option("maxFilesPerTrigger", pages_per_batch)
    if fmt == "parquet":
        return source.schema(SLIM_EXPORT_PAGE).parquet(path)
    return _pages_of_documents(source.text(path, wholetext=True), SLIM_EXPORT_PAGE)


def _unnest(pages: DataFrame, array: str) -> DataFrame:
    fields = pages.schema[array].dataType.elementType.names
    exploded = pages.select("page_seq", F.posexplode(array).alias("page_pos", "__rec"))
    return exploded.select("page_seq", F.col("page_pos").cast("int"), *[F.col("__rec")[f].alias(f) for f in fields])


def page_tickets(pages: DataFrame) -> DataFrame:
    """One row per ticket record: page_seq, 0-based page_pos, then the record's fields."""
    return _unnest(pages, "tickets")


def page_users(pages: DataFrame) -> DataFrame:
    """One row per sideloaded user record; a page without users adds none."""
    return _unnest(pages, "users")


def page_metric_sets(pages: DataFrame) -> DataFrame:
    """One row per sideloaded metric set record; a page without metric sets adds none."""
    return _unnest(pages, "metric_sets")


def page_records(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ticket, metric set and user records of the pages, as version logs."""
    return page_tickets(pages), page_metric_sets(pages), page_users(pages)


def _length(array: str):
    return F.when(F.col(array).isNotNull(), F.size(array)).cast("int")


def validate_pages(pages: DataFrame) -> DataFrame:
    """One row per page with what it carries and whether it may be used.

    A page is valid when it has a ``tickets`` array (empty is fine) and parsed;
    missing sideloads are allowed. ``repeated_fetch`` marks a page whose URL an
    earlier page already had; ``last_page`` one whose cursor ends the stream.
    """
    parsed = F.col(CORRUPT).isNull() if CORRUPT in pages.columns else F.lit(True)
    # A cursor that is stuck repeats one URL on very many pages, so these are not gathered by URL.
    fetches = pages.groupBy(F.col("url").alias("fetched_url")).agg(F.min("page_seq").alias("first_fetch"))
    pages = pages.join(fetches, F.col("url").eqNullSafe(F.col("fetched_url")), "left")
    return pages.select(
        "page_seq",
        "url",
        F.col("tickets").isNotNull().alias("has_tickets"),
        _length("tickets").alias("tickets"),
        _length("users").alias("users"),
        _length("metric_sets").alias("metric_sets"),
        (F.col("first_fetch") < F.col("page_seq")).alias("repeated_fetch"),
        (F.col("next_page").isNull() | (F.col("next_page") == F.col("url"))).alias("last_page"),
        (F.col("tickets").isNotNull() & parsed).alias("valid"),
    )


def quarantine_invalid(pages: DataFrame, checks: DataFrame, path: str) -> None:
    """Writes the pages that failed validation, whole, to the quarantine folder."""
    bad = checks.where(~F.col("valid")).select("page_seq")
    pages.join(bad, "page_seq", "left_semi").write.mode("append").parquet(path)


def require_valid_pages(checks: DataFrame) -> None:
    """Raises when any page failed validation, so no report is built on partial data."""
    bad = checks.where(~F.col("valid")).select("page_seq").limit(20).collect()
    if bad:
        seqs = ", ".join(str(r.page_seq) for r in bad)
        raise ValueError(f"export pages without a tickets array or that do not parse: {seqs}")


def page_chain_order(pages: DataFrame) -> DataFrame:
    """Follows the export cursor from page to page and numbers the pages of each chain.

    A URL is stood for by its lowest ``page_seq``; a chain starts at a URL no
    other page names as its next page and ends where the next page is NULL,
    is the page itself, names no page or one the chain already visited. A page
    that several chains reach belongs to the one whose start has the lowest
    ``page_seq``. Round k reaches the pages 2**k hops after those reached so
    far, until no jump of that length is left or all pages could have been
    reached, so a chain of n pages takes about log2(n) rounds. Pages on a loop
    that no start leads to are not reported.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    reps = pages.groupBy("url").agg(F.min(F.struct("page_seq", "next_page")).alias("p")).select(
        "url", "p.page_seq", "p.next_page"
    ).checkpoint()
    links = reps.where(F.col("next_page") != F.col("url")).select("url", F.col("next_page").alias("to"))
    jumps = links.join(reps.select(F.col("url").alias("to")), "to", "left_semi").select("url", "to").checkpoint()
    starts = reps.join(jumps.select(F.col("to").alias("url")), "url", "left_anti")
    reached = starts.select("url", F.struct(F.col("page_seq").alias("chain_start"), F.lit(0).alias("hop")).alias("place"))
    for k in range(reps.count().bit_length()):
        if jumps.isEmpty():
            break
        further = reached.join(jumps, "url").select(
            F.col("to").alias("url"),
            F.struct(F.col("place.chain_start"), (F.col("place.hop") + (1 << k)).alias("hop")).alias("place"),
        )
        reached = reached.union(further).groupBy("url").agg(F.min("place").alias("place")).checkpoint()
        onward = jumps.select(F.col("url").alias("to"), F.col("to").alias("after"))
        jumps = jumps.join(onward, "to").select("url", F.col("after").alias("to")).checkpoint()
    return reached.join(reps, "url").select("place.chain_start", F.col("place.hop").cast("int").alias("hop"), "page_seq", "url")
