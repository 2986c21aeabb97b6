"""Documents chosen so that sources reach their target weights in a token budget.

Documents form a tree: form (short, medium or long), language, source.  The budget is shared out from
the root by the weights of the branches.  A branch that can't use its share, even when its documents
repeat for several epochs, is filled completely, and the rest goes to its siblings by their weights;
only what no sibling can use goes back to the branch above.  A leaf takes whole epochs of its
documents and then the beginning of one more, in an order seeded for that epoch.

All steps are DataFrame expressions.  Texts are never shuffled: each leaf's share becomes a number of
epochs and a bound on the seeded order, against which every document is held where it lies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlift.llm.saved import saved

LEVELS = ("form", "lang", "source")
#: Characters from which a text is of medium length, and long.
MEDIUM_CHARS, LONG_CHARS = 1000, 8000
#: Target weights of branches, by their path; siblings that aren't named weigh 1.
TARGETS = {"short": 1, "medium": 6, "long": 3, "short/en": 4, "medium/en": 4, "long/en": 4}
#: Times that a document may occur.
EPOCHS = 4
SEED = 17
#: Documents of a leaf that one step of the running token count covers.
RUN_DOCUMENTS = 1_000
#: Leaves that are sent to every task; with more, documents are joined with them by leaf.
SENT_LEAVES = 100_000


def tokens_of(text: Column) -> Column:
    """Words of a text and one end."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint") + 1


def form_of(text: Column) -> Column:
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size >= LONG_CHARS, "long").when(size >= MEDIUM_CHARS, "medium").otherwise("short")


def place_of(doc_id: Column, seed: int, epoch: Column) -> Column:
    """A document's place in the seeded order of an epoch, from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("int"), doc_id), 11) / F.lit(float(1 << 53))


def shared_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: Column, epochs: int) -> DataFrame:
    """``leaves`` (levels, ``tokens``, ``n_docs``) with each leaf's ``budget``.

    ``weights`` names branches by their path, such as ``long/en``; others weigh 1.  ``budget`` is the
    total wanted, as an expression on ``capacity``, what all documents and epochs can give.
    """
    weight_of = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]) if weights else F.create_map().cast("map<string,double>")
    leaves = leaves.withColumn("capacity", F.col("tokens").cast("double") * epochs)
    above = leaves.agg(F.sum("capacity").alias("capacity")).select(F.lit("").alias("parent"), F.least(budget, "capacity").alias("to_share"))
    path = F.lit("")
    for level in levels:
        parent, path = path, F.concat(path, F.coalesce(F.col(level), F.lit("?")), F.lit("/"))
        nodes = leaves.groupBy(parent.alias("parent"), path.alias("path")).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", F.coalesce(F.try_element_at(weight_of, F.rtrim("path", F.lit("/"))), F.lit(1.0))).join(above, "parent")
        # Siblings fill up in the order of capacity for their weight.  Each row asks how much one unit of
        # weight gets if the siblings before it are full; the largest answer is the true one.
        siblings = Window.partitionBy("parent").orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf"))), "path")
        full = F.coalesce(F.sum("capacity").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("unit", F.when(open_weight > 0, (F.col("to_share") - full) / open_weight))
        unit = F.coalesce(F.max("unit").over(Window.partitionBy("parent")), F.lit(0.0))
        above = nodes.select(F.col("path").alias("parent"), F.greatest(F.least("capacity", F.col("weight") * unit), F.lit(0.0)).alias("to_share"))
    return leaves.withColumn("parent", path).join(above, "parent").withColumnRenamed("to_share", "budget").drop("parent", "capacity")


def mixed_documents(
    docs: DataFrame, weights: Mapping[str, float] = TARGETS, budget_share: float = 1.0, epochs: int = EPOCHS, seed: int = SEED
) -> DataFrame:
    """Every row with ``copies``, how often it occurs in the mix (0: not at all), and its leaf in ``form``, ``lang``, ``source``.

    The budget is ``budget_share`` of all tokens (words and one end for each text).  A leaf exceeds its
    budget by less than one document.  A NULL language or source is a branch of its own, ``?``.  Rows
    that repeat a ``doc_id`` share their place in the order; NULL ids do too.  Other columns of ``docs``
    are not read.  An empty table gives no rows.
    """
    text = F.col("text")
    rows = docs.select("doc_id", form_of(text).alias("form"), F.coalesce("lang", F.lit("?")).alias("lang"), F.coalesce("source", F.lit("?")).alias("source"), tokens_of(text).alias("tokens"))
    rows = saved(rows)  # no texts: only their sizes
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n_docs"))
    shares = shared_budgets(leaves, LEVELS, weights, budget_share * F.col("capacity") / epochs, epochs)
    shares = shares.withColumn("full_epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
    shares = saved(shares.withColumn("rest", F.col("budget") - F.col("full_epochs") * F.col("tokens")))
    small = shares.count() <= SENT_LEAVES

    def with_share(part: DataFrame, which: DataFrame) -> DataFrame:
        return part.join(F.broadcast(which) if small else which, list(LEVELS))

    # The running token count of a leaf, first over runs of its order, then within the run where the budget ends.
    placed = with_share(rows, shares.drop("tokens")).where("rest > 0").withColumn("place", place_of(F.col("doc_id"), seed, F.col("full_epochs")))
    run = F.floor(F.col("place") * F.ceil(F.col("n_docs") / RUN_DOCUMENTS)).alias("run")
    placed = placed.select(*LEVELS, "place", "tokens", "rest", run)
    in_order = Window.partitionBy(*LEVELS).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(*LEVELS, "run", "rest").agg(F.sum("tokens").alias("of_run")).withColumn("before", F.coalesce(F.sum("of_run").over(in_order), F.lit(0)))
    last = runs.where("before < rest AND before + of_run >= rest").select(*LEVELS, "run", "before")
    within = Window.partitionBy(*LEVELS).orderBy("place")
    earlier = F.sum("tokens").over(within) - F.sum("tokens").over(within.rangeBetween(Window.currentRow, Window.currentRow))
    ends = placed.join(last, [*LEVELS, "run"]).withColumn("until", F.col("before") + earlier)
    bounds = ends.where("until < rest").groupBy(*LEVELS).agg(F.max("place").alias("bound"))
    cuts = shares.select(*LEVELS, "full_epochs", "rest").join(bounds, list(LEVELS), "left")

    taken = F.col("full_epochs") + F.when((F.col("rest") > 0) & (place_of(F.col("doc_id"), seed, F.col("full_epochs")) <= F.coalesce("bound", F.lit(1.0))), 1).otherwise(0)
    return with_share(rows, cuts).select("doc_id", *LEVELS, "tokens", taken.alias("copies"))


def mixed_texts(docs: DataFrame, weights: Mapping[str, float] = TARGETS, budget_share: float = 1.0, epochs: int = EPOCHS) -> DataFrame:
    """The rows of the mix, each as often as it occurs there; columns are unchanged.  Rows without an id are left out."""
    mix = mixed_documents(docs, weights, budget_share, epochs).where("copies > 0 AND doc_id IS NOT NULL")
    copies = mix.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies"))
    chosen = docs.join(copies, docs["doc_id"] == copies["mixed_id"])
    return chosen.withColumn("mixed_copy", F.explode(F.expr("sequence(1, mixed_copies)"))).select(docs.columns)
