"""The cleaning job: raw extracts in, cleaned and flagged invoice lines out.

Twenty-one ordered steps. Junk text is judged before trimming and uppercasing
(it needs the original casing); conflicts (one description per code, one
country per customer, one date per invoice) are resolved before the second
dedup; flags come last because they read the settled values.

Layers written (see `Workspace`): screened lines (after the first dedup, each row
tagged with the step that drops it), resolved lines and lookups. Every step count in the
step log comes from those layers, so the log costs no extra pass over raw data. The whole
job also writes the clean table and the fact subset; elsewhere both are read off the
resolved lines.

Scale notes: repeats share their invoice, so lines are dealt out by invoice once, and the
layers keep them that way in buckets. While texts are few, lines carry numbers in their place
and repeats are found by hashing; otherwise lines are sorted by their texts. Lookups by customer only hold the customers that
differ from the rule, so lines need not be dealt out by customer.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.dates import is_partial_last_month, ntz_literal
from tillscope.functions.text import ci_key, is_short_value, junk_rule
from tillscope.operators.joins import LOOKUP_ROWS, collect_small, join_exceptions, join_lookup
from tillscope.operators.modes import resolve_mode
from tillscope.operators.ranking import exact_quantile_values, join_on_groups
from tillscope.plans.workspace import Workspace
from tillscope.sources.extracts import (
    COMBINED_LINES_SQL,
    LINE_COLUMNS,
    TEXT_COLUMNS,
    combine_extracts,
    read_description_rules,
    read_lines,
    read_non_product_codes,
)

FLAG_COLUMNS = [
    "is_non_product_code",
    "customer_type",
    "price_flag",
    "outliers_in_qnt",
    "is_partial_month",
    "transaction_type",
    "customer_segment",
    "is_censored",
]
CLEAN_COLUMNS = LINE_COLUMNS + FLAG_COLUMNS

# Bulk line threshold (absolute units) and censoring window (days).
BULK_QUANTITY = 100
INVOICE_KEY = "invoice_key"  # the invoice ignoring case and trailing spaces, which repeats share
BUCKET_ROWS = 1_000_000
PRODUCT_TEXTS = ["stock_code", "description"]
NUMBER_BITS = 20  # of a number in place of a text; such texts are at most LOOKUP_ROWS
CENSOR_DAYS = 90
WHOLESALE_PERCENTILE = 0.95

STEP_NAMES = {
    1: "remove repeated lines",
    2: "remove null descriptions",
    3: "remove short descriptions",
    4: "remove junk descriptions",
    12: "remove repeated lines after conflict resolution",
}


class ValidationError(RuntimeError):
    """A cleaned or modelled table broke one of its invariants."""


# ---------------------------------------------------------------- steps as functions


def dedup_lines(df: DataFrame, copies: str = "copies", along: Sequence[str] = ()) -> DataFrame:
    """Keep one row per group of lines equal in all eight columns.

    Text is compared ignoring case and trailing spaces and nulls are equal. The
    kept row is the group's smallest spelling in code-point order (uppercase and
    untrimmed-space-free copies first), so reruns keep the same row. `copies`
    counts the group's rows. Columns `along` depend on the texts alone and are kept.
    Lines already dealt out by `INVOICE_KEY`, which the result has too, stay where they are.
    """
    if INVOICE_KEY not in df.columns:
        df = df.withColumn(INVOICE_KEY, ci_key(F.col("invoice")))
    picks = [*TEXT_COLUMNS, "price", *along]
    # Grouped by a double itself, rows would be sorted twice. Adding 0.0 makes -0.0 equal to 0.0.
    price = (F.col("price") + F.lit(0.0)).alias("price")
    keys = [
        INVOICE_KEY,
        *[ci_key(F.col(c)).alias(f"_k_{c}") for c in TEXT_COLUMNS if c != "invoice"],
        *[F.col(c) for c in LINE_COLUMNS if c not in picks],
        price.cast("string").alias("_k_price"),
    ]
    picked = F.min(F.struct(*[price if c == "price" else F.col(c) for c in picks])).alias("_pick")
    grouped = df.groupBy(*keys).agg(picked, F.count(F.lit(1)).alias(copies))
    return grouped.select(
        *[F.col(f"_pick.{c}").alias(c) if c in picks else F.col(c) for c in LINE_COLUMNS],
        INVOICE_KEY,
        copies,
        *[F.col(f"_pick.{c}").alias(c) for c in along],
    )


def number_spellings(texts: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Number the distinct rows of a small table of texts in the order of `columns`.

    `<name>_group` is the smallest number among texts that are equal ignoring case and trailing spaces.
    """
    numbered = texts.withColumn(name, F.row_number().over(Window.orderBy(*columns)))
    alike = Window.partitionBy(*[ci_key(F.col(c)) for c in columns])
    return numbered.withColumn(f"{name}_group", F.min(name).over(alike))


def dedup_numbered_lines(df: DataFrame) -> DataFrame:
    """`dedup_lines` for lines with the numbers `product` and `place` in place of their texts, and their groups.

    The smallest number is the smallest spelling, so repeats are found by hashing instead of sorting.
    The invoice is its own key here.
    """
    price = (F.col("price") + F.lit(0.0)).alias("price")
    texts = F.shiftleft(F.col("product").cast("long"), NUMBER_BITS) + F.col("place")
    grouped = df.groupBy(INVOICE_KEY, "product_group", "place_group", "quantity", "invoice_date", price, "customer_id").agg(
        F.min(texts).alias("_texts"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(
        INVOICE_KEY,
        F.col(INVOICE_KEY).alias("invoice"),
        F.shiftright("_texts", NUMBER_BITS).cast("int").alias("product"),
        F.col("_texts").bitwiseAND(F.lit((1 << NUMBER_BITS) - 1)).cast("int").alias("place"),
        "quantity",
        "invoice_date",
        "price",
        "customer_id",
        "copies",
    )


def rules_by_kind(rules: DataFrame) -> dict[str, list[str]]:
    """The junk rule table as {rule_kind: [values]} (a fixed, small table)."""
    out: dict[str, list[str]] = {}
    for r in collect_small(rules.orderBy("rule_id")):
        out.setdefault(r.rule_kind, []).append(r.value)
    return out


def screen(texts: DataFrame, rules: dict[str, list[str]]) -> DataFrame:
    """Tag each description with the step (2, 3 or 4) that removes its lines, null if kept."""
    desc = F.col("description")
    rule = junk_rule(desc, rules)
    return texts.withColumn("junk_rule", rule).withColumn(
        "drop_step",
        F.when(desc.isNull(), 2)
        .when(is_short_value(desc, rules.get("short", [])), 3)
        .when(rule.isNotNull(), 4)
        .cast("int"),
    )


def tidy_text(df: DataFrame) -> DataFrame:
    """Steps 5-7: trim description and stock code, uppercase description."""
    return df.withColumn("description", F.upper(F.trim("description"))).withColumn(
        "stock_code", F.trim("stock_code")
    )


def transaction_type(invoice: Column, quantity: Column, price: Column) -> Column:
    """First match: C-prefixed invoice, stock note (no units out, price 0), return, sale."""
    return (
        F.when(F.upper(F.substring(invoice, 1, 1)) == "C", "Cancellation")
        .when((quantity <= 0) & (price == 0), "Stock Adjustment")
        .when(quantity <= 0, "Return")
        .otherwise("Sale")
    )


# ---------------------------------------------------------------- layers


def _combine(ws: Workspace) -> DataFrame:
    return combine_extracts(read_lines(ws.spark, ws.paths.archive), read_lines(ws.spark, ws.paths.current))


def combined_lines(ws: Workspace) -> DataFrame:
    """Both extracts as one raw line table (multiset union, see `combine_extracts`)."""
    return ws.table("raw_lines", lambda: _combine(ws))


def _buckets(ws: Workspace) -> int:
    """How many buckets the line layers have: by the size of the extracts, with work for all tasks on small ones."""

    def count() -> int:
        rows = sum(read_lines(ws.spark, path).count() for path in (ws.paths.archive, ws.paths.current))
        return max(1, math.ceil(rows / BUCKET_ROWS), min(ws.spark.sparkContext.defaultParallelism, rows // 50_000))

    return ws.value("line_buckets", count)


def junk_rules(ws: Workspace) -> dict[str, list[str]]:
    return ws.value("rules", lambda: rules_by_kind(read_description_rules(ws.spark, ws.paths.description_rules)))


def _non_product_codes(ws: Workspace) -> list[str]:
    def load() -> list[str]:
        rows = collect_small(read_non_product_codes(ws.spark, ws.paths.non_product_codes))
        return sorted({r.code.upper() for r in rows if r.code is not None})

    return ws.value("non_product_codes", load)


def _product_texts(ws: Workspace) -> DataFrame:
    """Every code with each of its descriptions as spelled on raw lines, screened."""

    def build() -> DataFrame:
        pairs = [read_lines(ws.spark, path).select(*PRODUCT_TEXTS) for path in (ws.paths.archive, ws.paths.current)]
        return screen(pairs[0].unionByName(pairs[1]).distinct(), junk_rules(ws))

    return ws.table("product_texts", build)


def _places(ws: Workspace) -> DataFrame:
    """Every country as spelled on raw lines, and whether any of its invoices is `respelled`: not written like its key."""

    def build() -> DataFrame:
        respelled = F.coalesce(F.col("invoice") != ci_key(F.col("invoice")), F.lit(True)).alias("respelled")
        lines = [read_lines(ws.spark, path).select("country", respelled) for path in (ws.paths.archive, ws.paths.current)]
        return lines[0].unionByName(lines[1]).groupBy("country").agg(F.max("respelled").alias("respelled"))

    return ws.table("places", build)


def _few_texts(ws: Workspace) -> bool:
    """Whether product texts and countries are few enough to be sent to the lines."""
    return ws.value("few_texts", lambda: max(_product_texts(ws).count(), _places(ws).count()) <= LOOKUP_ROWS)


def _product_numbers(ws: Workspace) -> DataFrame:
    return ws.table("product_numbers", lambda: number_spellings(_product_texts(ws), PRODUCT_TEXTS, "product"))


def _place_numbers(ws: Workspace) -> DataFrame:
    return ws.table("place_numbers", lambda: number_spellings(_places(ws).select("country"), ["country"], "place"))


def _by_spelling(ws: Workspace, lines: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The lines of invoices always written like their key, and the others, None if there are none."""
    if not ws.value("respelled", lambda: _places(ws).where("respelled").count() > 0):
        return lines, None

    def build() -> DataFrame:
        invoices = [read_lines(ws.spark, path).select("invoice", ci_key(F.col("invoice")).alias(INVOICE_KEY)) for path in (ws.paths.archive, ws.paths.current)]
        other = invoices[0].unionByName(invoices[1]).where(F.col("invoice") != F.col(INVOICE_KEY))
        return other.select(INVOICE_KEY, F.lit(True).alias("_respelled")).distinct()

    marked = join_exceptions(lines, ws.table("respelled_invoices", build), on=INVOICE_KEY)
    other = F.col("_respelled").isNotNull() | F.col(INVOICE_KEY).isNull()
    return marked.where(~other).drop("_respelled"), marked.where(other).drop("_respelled")


def _with_texts(lines: DataFrame, products: DataFrame, places: DataFrame) -> DataFrame:
    """Lines with the texts that their numbers stand for."""
    lines = lines.join(F.broadcast(products.drop("product_group")), "product")
    return lines.join(F.broadcast(places.select("place", "country")), "place")


def _screened(ws: Workspace) -> DataFrame:
    """The stored lines after step 1, with numbers in place of texts if those are few."""

    def build() -> DataFrame:
        lines = ws.view("raw_lines", lambda: _combine(ws)).withColumn(INVOICE_KEY, ci_key(F.col("invoice")))
        if not _few_texts(ws):
            lines = screen(lines.repartition(_buckets(ws), INVOICE_KEY), junk_rules(ws))
            return dedup_lines(lines, along=["junk_rule", "drop_step"])
        products, places = _product_numbers(ws), _place_numbers(ws)
        lines = join_on_groups(lines, F.broadcast(products.select(*PRODUCT_TEXTS, "product")), PRODUCT_TEXTS)
        lines = join_on_groups(lines, F.broadcast(places.select("country", "place")), ["country"]).drop(*PRODUCT_TEXTS, "country")
        usual, others = _by_spelling(ws, lines.repartition(_buckets(ws), INVOICE_KEY))
        usual = usual.join(F.broadcast(products.select("product", "product_group")), "product")
        usual = dedup_numbered_lines(usual.join(F.broadcast(places.select("place", "place_group")), "place"))
        if others is None:
            return usual
        others = dedup_lines(_with_texts(others, products, places), along=["product", "place"])
        return usual.unionByName(others.select(*usual.columns))

    return ws.bucketed("screened_lines", build, INVOICE_KEY, _buckets(ws))


def screened_lines(ws: Workspace) -> DataFrame:
    """Step 1 applied, with `copies`, `junk_rule` and `drop_step` per kept line.

    Lines are dealt out and stored with numbers in place of their texts, which are most of their bytes.
    """
    lines = _screened(ws)
    return _with_texts(lines, _product_numbers(ws), _place_numbers(ws)) if _few_texts(ws) else lines


def _tidy_lines(ws: Workspace) -> DataFrame:
    return tidy_text(screened_lines(ws).where(F.col("drop_step").isNull())).select(*LINE_COLUMNS, INVOICE_KEY)


def text_clean_lines(ws: Workspace) -> DataFrame:
    """Steps 1-7."""
    return _tidy_lines(ws).select(*LINE_COLUMNS)


def _code_descriptions(ws: Workspace) -> DataFrame:
    def build() -> DataFrame:
        lines, rows = text_clean_lines(ws), F.lit(1)
        if _few_texts(ws):
            counted = _screened(ws).groupBy("product").agg(F.count(F.lit(1)).alias("lines"))
            lines, rows = tidy_text(counted.join(_product_numbers(ws).where(F.col("drop_step").isNull()), "product")), F.col("lines")
        return resolve_mode(lines, ci_key(F.col("stock_code")), "description", "code_key", "canonical_description", rows=rows)

    return ws.table("lookup_code_description", build)


def _customer_countries(ws: Workspace) -> DataFrame:
    """Each customer's country, and whether any of its lines `varies` from it."""
    return ws.table(
        "customer_countries",
        lambda: resolve_mode(text_clean_lines(ws), F.col("customer_id"), "country", "customer_id", "resolved_country", "varies"),
    )


def _settle_descriptions(ws: Workspace, lines: DataFrame) -> DataFrame:
    """Step 8: the description on most lines of a code becomes that of all."""
    lines = join_lookup(lines.withColumn("code_key", ci_key(F.col("stock_code"))), _code_descriptions(ws), on="code_key")
    return lines.withColumn("description", F.coalesce("canonical_description", "description")).drop("code_key", "canonical_description")


def _resolve_texts(ws: Workspace, lines: DataFrame, moved: DataFrame) -> DataFrame:
    """Steps 8-12 on tidy lines with their texts."""
    lines = join_exceptions(_settle_descriptions(ws, lines), moved, on="customer_id")
    earliest = Window.partitionBy(INVOICE_KEY, "invoice")
    return dedup_lines(
        lines.withColumn("country", F.coalesce("resolved_country", "country"))
        .withColumn("price", F.round("price", 3))
        .withColumn("invoice_date", F.min("invoice_date").over(earliest))
        .select(*LINE_COLUMNS, INVOICE_KEY)
    )


def _resolve_numbers(ws: Workspace, lines: DataFrame, moved: DataFrame) -> DataFrame:
    """Steps 5-12 on screened lines with numbers in place of texts. The settled texts are numbered anew."""
    kept = _product_numbers(ws).where(F.col("drop_step").isNull()).select("product", *PRODUCT_TEXTS)
    settled = ws.table("settled_texts", lambda: _settle_descriptions(ws, tidy_text(kept)), refresh=True)
    products = ws.table("settled_numbers", lambda: number_spellings(settled.select(*PRODUCT_TEXTS).distinct(), PRODUCT_TEXTS, "settled"), refresh=True)
    numbers = join_on_groups(settled, products, PRODUCT_TEXTS).select("product", "settled", F.col("settled_group").alias("product_group"))
    places = _place_numbers(ws)
    targets = F.broadcast(places.select(F.col("country").alias("resolved_country"), F.col("place").alias("_moved")))
    moved = ws.table("moved_places", lambda: moved.join(targets, "resolved_country").select("customer_id", "_moved"), refresh=True)

    lines = lines.join(F.broadcast(numbers), "product").drop("product").withColumnRenamed("settled", "product")
    earliest = lines.groupBy(INVOICE_KEY).agg(F.min("invoice_date").alias("_earliest"))
    lines = lines.join(earliest.hint("shuffle_hash"), INVOICE_KEY)
    lines = join_exceptions(lines, moved, on="customer_id").withColumns(
        {"place": F.coalesce("_moved", "place"), "price": F.round("price", 3), "invoice_date": F.col("_earliest")}
    )
    found = dedup_numbered_lines(lines.join(F.broadcast(places.select("place", "place_group")), "place"))
    texts = products.select(F.col("settled").alias("product"), *PRODUCT_TEXTS)
    return _with_texts(found, texts, places).select(*LINE_COLUMNS, INVOICE_KEY, "copies")


def resolved_lines(ws: Workspace) -> DataFrame:
    """Steps 8-12, with `copies` from the second dedup."""

    def build() -> DataFrame:
        moved = ws.table("moved_customers", lambda: _customer_countries(ws).where("varies").drop("varies"), refresh=True)
        if not _few_texts(ws):
            return _resolve_texts(ws, _tidy_lines(ws), moved)
        usual, others = _by_spelling(ws, _screened(ws))
        usual = _resolve_numbers(ws, usual, moved)
        if others is None:
            return usual
        others = _with_texts(others, _product_numbers(ws), _place_numbers(ws)).where(F.col("drop_step").isNull())
        return usual.unionByName(_resolve_texts(ws, tidy_text(others), moved))

    return ws.bucketed("resolved_lines", build, INVOICE_KEY, _buckets(ws))


def resolve_conflicts(ws: Workspace) -> DataFrame:
    """Steps 8-12 as the eight line columns."""
    return resolved_lines(ws).select(*LINE_COLUMNS)


def latest_invoice_time(ws: Workspace) -> dt.datetime:
    return ws.value("latest_invoice_time", lambda: resolved_lines(ws).agg(F.max("invoice_date")).first()[0])


def customer_flags(ws: Workspace) -> DataFrame:
    """Per customer: mean units of its sale lines, segment, first sale time, censoring."""

    def build() -> DataFrame:
        lines = resolved_lines(ws).where(F.col("customer_id").isNotNull())
        sale = transaction_type(F.col("invoice"), F.col("quantity"), F.col("price")) == "Sale"
        per_customer = lines.groupBy("customer_id").agg(
            F.avg(F.when(sale, F.col("quantity"))).alias("avg_qnt_per_cust"),
            F.min(F.when(sale, F.col("invoice_date"))).alias("first_purchase_date"),
        )
        cutoff = exact_quantile_values(per_customer, "avg_qnt_per_cust", [WHOLESALE_PERCENTILE])[0]
        latest = latest_invoice_time(ws)
        censor_from = ntz_literal(latest - dt.timedelta(days=CENSOR_DAYS))
        segment = (
            F.when(F.col("avg_qnt_per_cust").isNull(), "N/A")
            .when(F.col("avg_qnt_per_cust") >= F.lit(cutoff), "Wholesale")
            .otherwise("Retail")
        )
        censored = F.when(F.col("first_purchase_date").isNull(), F.lit(None)).otherwise(
            (F.col("first_purchase_date") > censor_from).cast("int")
        )
        return per_customer.select(
            "customer_id",
            "avg_qnt_per_cust",
            segment.alias("customer_segment"),
            "first_purchase_date",
            censored.cast("int").alias("is_censored"),
        )

    return ws.table("lookup_customer_flags", build)


def flag_lines(ws: Workspace, *more: Column) -> DataFrame:
    """The resolved lines with the flags that need no other line, steps 13 to 18, and the columns `more`."""
    codes = _non_product_codes(ws)
    latest = latest_invoice_time(ws)
    return resolved_lines(ws).select(
        *LINE_COLUMNS,
        F.upper(F.col("stock_code")).isin(codes).cast("int").alias("is_non_product_code"),
        F.when(F.col("customer_id").isNull(), "Guest/Unregistered").otherwise("Registered").alias("customer_type"),
        F.when(F.col("price") <= 0, "Zero/Adjustment").otherwise("Normal").alias("price_flag"),
        F.when(F.abs("quantity") > BULK_QUANTITY, "Wholesale/Bulk").otherwise("Normal transaction").alias(
            "outliers_in_qnt"
        ),
        F.when(is_partial_last_month(F.col("invoice_date"), latest), "Partial month")
        .otherwise("Regular month")
        .alias("is_partial_month"),
        transaction_type(F.col("invoice"), F.col("quantity"), F.col("price")).alias("transaction_type"),
        INVOICE_KEY,
        *more,
    )


def _flagged_lines(ws: Workspace) -> DataFrame:
    """Steps 13-20. Most customers are uncensored retail customers; only the others are looked up."""
    usual = (F.col("customer_segment") == "Retail") & F.col("is_censored").eqNullSafe(F.lit(0))
    flags = F.struct("customer_segment", "is_censored").alias("_flags")
    others = ws.table("unusual_customers", lambda: customer_flags(ws).where(~usual).select("customer_id", flags))
    lines = join_exceptions(flag_lines(ws), others, on="customer_id")
    guest, found = F.col("customer_id").isNull(), F.col("_flags").isNotNull()
    return lines.select(
        *CLEAN_COLUMNS[:-2],
        F.when(guest, "N/A").when(found, F.col("_flags.customer_segment")).otherwise("Retail").alias("customer_segment"),
        F.when(guest, F.lit(None)).when(found, F.col("_flags.is_censored")).otherwise(0).cast("int").alias("is_censored"),
        INVOICE_KEY,
    )


def add_flags(ws: Workspace) -> DataFrame:
    """Steps 13-20 on the resolved lines."""
    return _flagged_lines(ws).select(*CLEAN_COLUMNS)


def clean_lines(ws: Workspace) -> DataFrame:
    """The cleaned, flagged line table (16 columns)."""
    return ws.view("clean_lines", lambda: _flagged_lines(ws)).select(*CLEAN_COLUMNS)


def valid_line_filter() -> Column:
    return (
        (F.col("transaction_type") == "Sale")
        & (F.col("is_non_product_code") == 0)
        & F.col("description").isNotNull()
        & (F.col("price") > 0)
    )


def fact_subset(ws: Workspace) -> DataFrame:
    """Step 21: clean lines that are real product sales (guests kept)."""
    return ws.view("fact_lines", lambda: clean_lines(ws).where(valid_line_filter()))


def step_log(ws: Workspace) -> DataFrame:
    """Rows removed and left after each deleting step (1-4 and 12)."""

    def build() -> DataFrame:
        s = screened_lines(ws).agg(
            F.sum("copies").alias("raw"),
            F.count(F.lit(1)).alias("after1"),
            F.sum(F.when(F.col("drop_step") == 2, 1).otherwise(0)).alias("d2"),
            F.sum(F.when(F.col("drop_step") == 3, 1).otherwise(0)).alias("d3"),
            F.sum(F.when(F.col("drop_step") == 4, 1).otherwise(0)).alias("d4"),
        ).first()
        r = resolved_lines(ws).agg(F.count(F.lit(1)).alias("after12")).first()
        raw, after1 = int(s.raw or 0), int(s.after1 or 0)
        d2, d3, d4 = int(s.d2 or 0), int(s.d3 or 0), int(s.d4 or 0)
        after4 = after1 - d2 - d3 - d4
        rows = [
            (1, STEP_NAMES[1], raw - after1, after1),
            (2, STEP_NAMES[2], d2, after1 - d2),
            (3, STEP_NAMES[3], d3, after1 - d2 - d3),
            (4, STEP_NAMES[4], d4, after4),
            (12, STEP_NAMES[12], after4 - int(r.after12), int(r.after12)),
        ]
        return ws.spark.createDataFrame(
            rows, "step_number int, step_name string, rows_removed bigint, rows_after bigint"
        )

    return ws.table("cleaning_step_log", build)


def junk_preview(ws: Workspace) -> DataFrame:
    """Each description the junk step removes, with its rule and line count."""
    return (
        screened_lines(ws)
        .where(F.col("drop_step") == 4)
        .groupBy("junk_rule", "description")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


NON_NULL_FLAGS = FLAG_COLUMNS[:-1]


def table_metrics(clean: DataFrame) -> DataFrame:
    """Metrics of the clean lines and of the fact subset among them.

    One pass groups equal lines where they lie and serves both tables. Distinct values are counted
    from one narrow column at a time, as several distinct counts at once copy every line.
    """
    lines = clean.groupBy(*CLEAN_COLUMNS, INVOICE_KEY).agg(F.count(F.lit(1)).alias("_n")).withColumn("_fact", valid_line_filter())
    found = {}
    for table, inside in (("clean", F.lit(True)), ("fact", F.col("_fact"))):

        def total(value: Column) -> Column:
            return F.sum(F.when(inside, value * F.col("_n")))

        def nulls(*columns: str) -> Column:
            return total(sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0)))

        metrics = {
            "rows": F.coalesce(total(F.lit(1)), F.lit(0)),
            "null_flags": nulls(*NON_NULL_FLAGS),
            "null_description": nulls("description"),
            "null_customer_id": nulls("customer_id"),
            "min_price": F.min(F.when(inside, F.col("price"))),
            "max_price": F.max(F.when(inside, F.col("price"))),
            "min_quantity": F.min(F.when(inside, F.col("quantity"))),
            "max_quantity": F.max(F.when(inside, F.col("quantity"))),
            "guest_rows": nulls("customer_id"),
            "total_quantity": total(F.col("quantity")),
            "revenue": total(F.col("quantity") * F.col("price")),
            "repeated_rows": F.coalesce(F.sum(F.when(inside, F.col("_n") - 1)), F.lit(0)),
        }
        found |= {(metric, table): value for metric, value in metrics.items()}
    report = _as_rows(lines, found)
    for metric, column in {"distinct_stock_codes": "stock_code", "distinct_customers": "customer_id", "distinct_countries": "country"}.items():
        in_fact = F.max(F.coalesce(valid_line_filter(), F.lit(False)).cast("int")).alias("_fact")
        values = clean.where(F.col(column).isNotNull()).groupBy(column).agg(in_fact)
        counts = {(metric, "clean"): F.count(F.lit(1)), (metric, "fact"): F.coalesce(F.sum("_fact"), F.lit(0))}
        report = report.unionByName(_as_rows(values, counts))
    return report


def _as_rows(df: DataFrame, found: dict[tuple[str, str], Column]) -> DataFrame:
    """The aggregates `found` of `df`, each as a row with its metric and table."""
    agg = df.agg(*[value.cast("double").alias(f"{metric}_{table}") for (metric, table), value in found.items()])
    cells = ", ".join(f"'{metric}', '{table}', `{metric}_{table}`" for metric, table in found)
    return agg.selectExpr(f"stack({len(found)}, {cells}) as (metric, table_name, value)")


def validation_report(ws: Workspace) -> DataFrame:
    """Metrics of the clean table beside the fact subset; fails on null flags or repeats."""

    report = ws.table("cleaning_validation", lambda: table_metrics(ws.view("clean_lines", lambda: _flagged_lines(ws))))
    bad = report.where(
        (F.col("table_name") == "clean")
        & F.col("metric").isin("null_flags", "repeated_rows")
        & (F.col("value") != 0)
    ).collect()
    if bad:
        raise ValidationError("clean table check failed: " + ", ".join(f"{r.metric}={r.value}" for r in bad))
    return report


def run_cleaning(ws: Workspace) -> DataFrame:
    """The whole job: writes and publishes clean lines, lookups, step log, validations and the fact subset.

    Rebuilds every layer from the extracts.
    """
    ws.forget(
        "product_texts",
        "places",
        "few_texts",
        "respelled",
        "respelled_invoices",
        "product_numbers",
        "place_numbers",
        "screened_lines",
        "lookup_code_description",
        "lookup_customer_country",
        "lookup_invoice_date",
        "resolved_lines",
        "latest_invoice_time",
        "lookup_customer_flags",
        "customer_countries",
        "unusual_customers",
        "clean_lines",
        "fact_lines",
        "cleaning_step_log",
        "cleaning_validation",
    )
    ws.bucketed("clean_lines", lambda: _flagged_lines(ws), INVOICE_KEY, _buckets(ws))
    clean = clean_lines(ws)
    ws.table("fact_lines", lambda: clean.where(valid_line_filter()))
    ws.table("lookup_customer_country", lambda: _customer_countries(ws).drop("varies"))
    ws.table("lookup_invoice_date", lambda: _tidy_lines(ws).groupBy(INVOICE_KEY, "invoice").agg(F.min("invoice_date").alias("invoice_date")).drop(INVOICE_KEY))
    step_log(ws)
    validation_report(ws)
    ws.publish(
        "clean_lines",
        "fact_lines",
        "lookup_code_description",
        "lookup_customer_country",
        "lookup_invoice_date",
        "lookup_customer_flags",
        "cleaning_step_log",
        "cleaning_validation",
    )
    return clean


# ---------------------------------------------------------------- queries (spark, source folder)


def combine_extracts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return combined_lines(Workspace(spark, source_dir))


def clean_text_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return text_clean_lines(Workspace(spark, source_dir))


def resolve_line_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolve_conflicts(Workspace(spark, source_dir))


def flag_clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return add_flags(Workspace(spark, source_dir))


def clean_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_cleaning(Workspace(spark, source_dir))


def fact_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_subset(Workspace(spark, source_dir))


def cleaning_step_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return step_log(Workspace(spark, source_dir))


def junk_rule_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return junk_preview(Workspace(spark, source_dir))


def cleaning_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation_report(Workspace(spark, source_dir))


# Steps 1-7 in SQL over the raw extracts and the rule table: repeats folded to
# their smallest spelling, then null, short and junk descriptions dropped, then
# text tidied. Used to check `clean_text_lines`.
CLEAN_TEXT_LINES_SQL = f"""
WITH lines AS ({COMBINED_LINES_SQL}),
picked AS (
  SELECT min({{'invoice': invoice, 'stock_code': stock_code, 'description': description,
              'country': country}}) AS p,
         quantity, invoice_date, price, customer_id
  FROM lines
  GROUP BY upper(rtrim(invoice)), upper(rtrim(stock_code)), upper(rtrim(description)), quantity,
           invoice_date, price, customer_id, upper(rtrim(country))
),
deduped AS (
  SELECT p.invoice AS invoice, p.stock_code AS stock_code, p.description AS description,
         quantity, invoice_date, price, customer_id, p.country AS country
  FROM picked
),
short AS (SELECT upper(rtrim(value)) AS v FROM description_rules WHERE rule_kind = 'short'),
upper_exact AS (SELECT upper(value) AS v FROM description_rules WHERE rule_kind = 'upper_exact'),
lower_pattern AS (SELECT lower(value) AS v FROM description_rules WHERE rule_kind = 'lower_pattern'),
lower_exact AS (SELECT upper(value) AS v FROM description_rules WHERE rule_kind = 'lower_exact')
SELECT invoice, trim(stock_code) AS stock_code, upper(trim(description)) AS description,
       quantity, invoice_date, price, customer_id, country
FROM deduped d
WHERE description IS NOT NULL
  AND upper(rtrim(description)) NOT IN (SELECT v FROM short)
  AND NOT (description = upper(description)
           AND upper(trim(description)) IN (SELECT v FROM upper_exact))
  AND NOT (description <> upper(description)
           AND (EXISTS (SELECT 1 FROM lower_pattern lp WHERE contains(lower(d.description), lp.v))
                OR upper(description) IN (SELECT v FROM lower_exact)))
"""

# Steps 8-12 in SQL on top of steps 1-7: modes per code and per customer, price
# rounded half away from zero on its shortest decimal form, earliest time per
# invoice, then repeats folded again. Used to check `resolve_line_conflicts`.
RESOLVE_LINE_CONFLICTS_SQL = f"""
WITH tc AS ({CLEAN_TEXT_LINES_SQL}),
code_desc AS (
  SELECT k, description AS canonical_description FROM (
    SELECT k, description, row_number() OVER (PARTITION BY k ORDER BY n DESC, description) AS rn
    FROM (SELECT upper(rtrim(stock_code)) AS k, description, count(*) AS n
          FROM tc WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2)
  ) WHERE rn = 1
),
customer_country AS (
  SELECT customer_id, country AS resolved_country FROM (
    SELECT customer_id, country, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM (SELECT customer_id, country, count(*) AS n
          FROM tc WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2)
  ) WHERE rn = 1
),
resolved AS (
  SELECT tc.invoice, tc.stock_code,
         coalesce(cd.canonical_description, tc.description) AS description,
         tc.quantity,
         min(tc.invoice_date) OVER (PARTITION BY tc.invoice) AS invoice_date,
         CAST(round(CAST(CAST(tc.price AS VARCHAR) AS DECIMAL(38, 12)), 3) AS DOUBLE) AS price,
         tc.customer_id,
         coalesce(cc.resolved_country, tc.country) AS country
  FROM tc
  LEFT JOIN code_desc cd ON upper(rtrim(tc.stock_code)) = cd.k
  LEFT JOIN customer_country cc ON tc.customer_id = cc.customer_id
),
picked AS (
  SELECT min({{'invoice': invoice, 'stock_code': stock_code, 'description': description,
              'country': country}}) AS p,
         quantity, invoice_date, price, customer_id
  FROM resolved
  GROUP BY upper(rtrim(invoice)), upper(rtrim(stock_code)), upper(rtrim(description)), quantity,
           invoice_date, price, customer_id, upper(rtrim(country))
)
SELECT p.invoice AS invoice, p.stock_code AS stock_code, p.description AS description,
       quantity, invoice_date, price, customer_id, p.country AS country
FROM picked
"""

# Steps 13-20 in SQL on top of steps 1-12: per-line flags, customer segment
# from the 95th percentile of mean sale quantity, and censoring. Used to check
# `flag_clean_lines`.
FLAG_CLEAN_LINES_SQL = f"""
WITH r AS ({RESOLVE_LINE_CONFLICTS_SQL}),
typed AS (
  SELECT r.*,
         CASE WHEN upper(substr(invoice, 1, 1)) = 'C' THEN 'Cancellation'
              WHEN quantity <= 0 AND price = 0 THEN 'Stock Adjustment'
              WHEN quantity <= 0 THEN 'Return'
              ELSE 'Sale' END AS transaction_type
  FROM r
),
latest AS (SELECT max(invoice_date) AS t FROM r),
cust AS (
  SELECT customer_id,
         avg(quantity) FILTER (WHERE transaction_type = 'Sale') AS avg_q,
         min(invoice_date) FILTER (WHERE transaction_type = 'Sale') AS first_sale
  FROM typed WHERE customer_id IS NOT NULL GROUP BY customer_id
),
cutoff AS (SELECT quantile_cont(avg_q, {WHOLESALE_PERCENTILE}) AS c FROM cust),
segments AS (
  SELECT customer_id,
         CASE WHEN avg_q IS NULL THEN 'N/A' WHEN avg_q >= cutoff.c THEN 'Wholesale' ELSE 'Retail' END AS segment,
         CASE WHEN first_sale IS NULL THEN NULL
              ELSE CAST(first_sale > latest.t - INTERVAL {CENSOR_DAYS} DAY AS INT) END AS censored
  FROM cust, cutoff, latest
)
SELECT l.invoice, l.stock_code, l.description, l.quantity, l.invoice_date, l.price, l.customer_id, l.country,
       CAST(upper(l.stock_code) IN (SELECT upper(code) FROM non_product_codes) AS INT) AS is_non_product_code,
       CASE WHEN l.customer_id IS NULL THEN 'Guest/Unregistered' ELSE 'Registered' END AS customer_type,
       CASE WHEN l.price <= 0 THEN 'Zero/Adjustment' ELSE 'Normal' END AS price_flag,
       CASE WHEN abs(l.quantity) > {BULK_QUANTITY} THEN 'Wholesale/Bulk' ELSE 'Normal transaction' END
         AS outliers_in_qnt,
       CASE WHEN CAST(latest.t AS DATE) < last_day(CAST(latest.t AS DATE))
                 AND date_trunc('month', l.invoice_date) = date_trunc('month', latest.t)
            THEN 'Partial month' ELSE 'Regular month' END AS is_partial_month,
       l.transaction_type,
       CASE WHEN l.customer_id IS NULL THEN 'N/A' ELSE coalesce(s.segment, 'N/A') END AS customer_segment,
       CASE WHEN l.customer_id IS NULL THEN NULL ELSE s.censored END AS is_censored
FROM typed l
CROSS JOIN latest
LEFT JOIN segments s ON l.customer_id = s.customer_id
"""

# The whole cleaning job and its fact subset (step 21) in SQL.
CLEAN_INVOICE_LINES_SQL = FLAG_CLEAN_LINES_SQL

FACT_LINES_SQL = f"""
SELECT * FROM ({FLAG_CLEAN_LINES_SQL})
WHERE transaction_type = 'Sale' AND is_non_product_code = 0 AND description IS NOT NULL AND price > 0
"""
