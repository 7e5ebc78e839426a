"""Find credentials in texts and tell live-looking ones from copied examples.

Three patterns find what looks like a credential by its form. Long strings that mix letters
and digits are candidates as well: their hashes are counted over all owners and
repositories. A string that many owners hold is an example from a manual; one that a single
owner holds may open something. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed: pattern, group that holds
#: the value, least length of that value. The last kind needs the owners' counts too.
KINDS = {
    "assign": (
        r"""(?=[PSTApsta])((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
    "live": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}", 0, 16),
}
BASE = ("assign", "access", "hex")


def _hits(text: Column, kind: str) -> Column:
    """All matches of a kind: characters since the match before, the match's length, its value's length and hash."""
    pattern, group, _ = KINDS[kind]
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    whole = value if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.struct(
        F.lit(list(KINDS).index(kind)).alias("kind"),
        F.arrays_zip(
            F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
            F.transform(whole, F.length).alias("length"),
            F.transform(value, F.length).alias("value_length"),
            F.transform(value, lambda v: F.when(v.rlike("[0-9]") & v.rlike("[A-Za-z]"), F.xxhash64(v))).alias("hash"),
        ).alias("found"),
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def find_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    owner_column: str = "source", repository_column: str = "doc_id",
    most_owners: int = 2, most_repositories: int = 20,
) -> DataFrame:
    """One row per input row with the spans of its secrets.

    ``spans`` is an array of (start, kind, stop) in code points, sorted; ``kind`` is the place in
    ``KINDS``. Matches of a kind do not overlap, and those with too short a value are dropped.
    A ``live`` span is a long mixed string that a single owner holds, however often, or that at
    most ``most_owners`` owners hold in at most ``most_repositories`` repositories; ``n_copied``
    counts the others. ``row`` is a hash of id and text. NULL and empty texts have no spans; a missing owner counts as one
    owner. Repeated rows stay and do not count as further repositories.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(owner_column).alias("owner"), F.col(repository_column).alias("repository"),
        F.coalesce(text_column, F.lit("")).alias("text"), F.xxhash64(id_column, text_column).alias("row"),
    )
    # the number is fixed once the table is written, so later steps can join on it
    found = rows.select(
        F.monotonically_increasing_id().alias("number"), "id", "row", "owner", "repository",
        F.filter(F.array(*(_hits(F.col("text"), k) for k in KINDS)), lambda h: F.size(h["found"]) > 1).alias("hits"),
    ).checkpoint()

    order = Window.partitionBy("number", "kind").orderBy("pos")
    least = F.array(*(F.lit(n) for _, _, n in KINDS.values()))
    spans = (
        found.select("number", "owner", "repository", F.explode("hits").alias("hit"))
        .select("number", "owner", "repository", "hit.kind", F.posexplode("hit.found").alias("pos", "m"))
        .where("m.length IS NOT NULL")
        .withColumn("stop", F.sum(F.expr("m.gap + m.length")).over(order))
        .where(F.col("m.value_length") >= least[F.col("kind")])
        .select("number", "owner", "repository", "kind", (F.col("stop") - F.col("m.length")).alias("start"), "stop", "m.hash")
    )
    live = list(KINDS).index("live")
    candidates = spans.where((F.col("kind") == live) & F.col("hash").isNotNull())
    owners = (
        candidates.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = candidates.join(owners, "hash").withColumn(
        "copied", (F.col("owners") > most_owners) | ((F.col("owners") > 1) & (F.col("repositories") > most_repositories))
    )
    columns = ["number", "kind", "start", "stop"]
    every = spans.where(F.col("kind") < live).select(*columns, F.lit(False).alias("copied")).union(judged.select(*columns, "copied"))
    by_row = every.groupBy("number").agg(
        F.array_sort(F.collect_list(F.when(~F.col("copied"), F.struct("start", "kind", "stop")))).alias("spans"),
        F.count_if("copied").alias("n_copied"),
    )
    none = F.expr("CAST(array() AS array<struct<start: bigint, kind: int, stop: bigint>>)")
    return found.join(by_row, "number", "left").select(
        F.col("id").alias(id_column), "row", F.coalesce("spans", none).alias("spans"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document; sources are the owners."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == list(KINDS).index(kind))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in BASE), F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), count("live").alias("n_live"), "n_copied",
    )


def mask_secrets(docs: DataFrame, found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with each secret's characters replaced; overlapping spans get one mask.

    ``found`` comes from ``find_secrets`` over the same ``doc_id`` and ``text``. Only texts with
    secrets change, and ``n_chars`` with them.
    """
    marked = found.where(F.size("spans") > 0).groupBy("row").agg(F.first("spans").alias("spans"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("CAST(array() AS array<string>)").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        upto = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(
            F.greatest(done["at"], span["stop"]).alias("at"),
            F.when(span["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(upto, F.lit(mask)))).alias("parts"),
        )

    masked = F.aggregate("spans", start, step, lambda d: F.concat(
        F.array_join(d["parts"], ""), F.substring(F.col("text"), (d["at"] + 1).cast("int"), F.length("text"))
    ))
    rows = docs.select(F.struct("*").alias("doc"), "text", F.xxhash64("doc_id", "text").alias("row")).join(marked, "row", "left")
    rows = rows.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked))
    chars = F.when(F.col("spans").isNull(), F.col("doc.n_chars")).otherwise(F.length("text"))
    new = {"text": F.col("text"), "n_chars": chars.cast(docs.schema["n_chars"].dataType)}
    return rows.select(*(new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))
