"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998), without Python UDFs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewcast.llm.expressions import word_count
from viewcast.llm.salting import Salting
from viewcast.sources.workspace import materialize

UNIT_KEYS = ["origin", "fingerprint"]
NO_RESIDUAL = "named_struct('fingerprint', bigint(NULL), 'size', 0d, 'mass', 0d)"


def cycling_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to sources sorted in code point order, with nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit(list(weights)), position % len(weights))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Each output row has ``doc_id``, ``source``, ``fingerprint``, ``size`` (in words), the source's ``source_size`` and
    ``target``, and ``copies``.

    ``weight`` is evaluated on a table with one row (``source``, ``source_size``) per source. The word budget, ``share``
    of all words, is allocated to sources by weight. Each target is capped at ``max_copies`` times the source size, and
    the excess is redistributed to the other sources by weight.

    Each document's expected copy count, target / source_size, is rounded up or down without bias. Pairs of documents
    transfer their fractional mass, measured in words, until one of them has an integer count. The residual from each
    group of ``fan_in`` documents moves up to the next level of a tree, which limits how much of a source is aggregated
    at once. Total word mass is conserved, so a source deviates from its target by less than the size of the last
    remaining document. All randomness comes from hashing the rows and ``seed``, so results are deterministic
    regardless of partitioning.

    Null is treated as its own source, null or negative weights count as 0, and null or blank texts have size 0 and are
    rounded down. Rows with the same id, source and text are rounded together as one document. Other columns are
    ignored, and empty input gives empty output.
    """
    doc_sizes = docs.select(
        "doc_id", *_unit_keys(seed), word_count(F.col("text")).alias("size")
    )
    doc_sizes = materialize(doc_sizes, "mix-sizes")
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = sources.withColumn("source", F.col("origin.source")).withColumn(
        "weight", F.greatest(weight, F.lit(0.0))
    )
    sources = _with_targets(materialize(sources, "mix-sources"), share, max_copies)
    sources = sources.withColumn(
        "due", F.expr("coalesce(try_divide(target, source_size), 0)")
    )

    salting = Salting.from_sizes(sources, "origin", "n_docs")
    units = salting.join(
        doc_sizes.groupBy(UNIT_KEYS).agg(F.sum("size").cast("double").alias("size")),
        sources,
        "fingerprint",
    )
    residual = F.struct(
        "fingerprint", "size", F.expr("size * (due - floor(due))").alias("mass")
    )
    residuals = units.select("origin", "n_docs", residual.alias("residual")).filter(
        "residual.mass > 0"
    )
    rounded_up = _select_rounded_up_docs(
        residuals, sources.agg(F.max("n_docs")).first()[0] or 0, fan_in
    ).withColumn("extra", F.lit(1))
    return salting.join(
        doc_sizes.join(rounded_up, UNIT_KEYS, "left"), sources, "fingerprint"
    ).selectExpr(
        "doc_id",
        "source",
        "fingerprint",
        "size",
        "source_size",
        "target",
        "int(due) + coalesce(extra, 0) AS copies",
    )


def mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, with all its columns, by the number of copies computed by :func:`plan_mix`."""
    plan = plan_mix(docs, weight, share, max_copies, seed).filter("copies > 0")
    plan = plan.select(
        F.struct("source").alias("origin"), "fingerprint", "copies"
    ).distinct()
    # The plan has a row for most documents, so it is too large to broadcast. A shuffle hash join avoids sorting texts.
    plan = materialize(plan, "mix-plan").hint("shuffle_hash")
    sampled = docs.select(*_unit_keys(seed), F.struct("*").alias("row")).join(
        plan, UNIT_KEYS
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _unit_keys(seed: int) -> list[Column]:
    """Build the join keys for a sampling unit. Wrapping ``source`` in a struct makes the join null-safe."""
    return [
        F.struct("source").alias("origin"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("fingerprint"),
    ]


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit of weight until no more sources reach their cap."""
    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = next_level


def _select_rounded_up_docs(
    residuals: DataFrame, max_source_docs: int, fan_in: int
) -> DataFrame:
    """Return the documents whose copy count is rounded up at any level of the aggregation tree."""
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, not {fan_in}")
    selected_by_level, docs_per_node = [], 1
    while docs_per_node < max_source_docs:
        docs_per_node *= fan_in
        level = len(selected_by_level)
        node = F.pmod(
            F.xxhash64(F.lit(level), "residual.fingerprint"),
            F.ceil(F.col("n_docs") / docs_per_node),
        )
        nodes = residuals.groupBy("origin", "n_docs", node).agg(
            F.collect_list("residual").alias("rivals")
        )
        outcomes = nodes.select(
            "origin",
            "n_docs",
            _pivotal_sample(F.sort_array("rivals"), level).alias("outcome"),
        )
        residuals = materialize(
            outcomes.select("origin", "n_docs", "outcome.*"), "mix-level"
        )
        selected_by_level.append(residuals.select("origin", F.explode("winners")))
    is_rounded_up = _hash_to_uniform(
        F.col("residual.fingerprint"), len(selected_by_level)
    ) * F.col("residual.size") < F.col("residual.mass")
    return reduce(
        DataFrame.union,
        selected_by_level,
        residuals.filter(is_rounded_up).select("origin", "residual.fingerprint"),
    )


def _pivotal_sample(candidates: Column, level: int) -> Column:
    """Reduce an array of candidates to the rounded-up documents (``winners``) and one ``residual``.

    At each step, one of two candidates receives their combined mass, up to its size. The selection probabilities
    preserve each candidate's expected mass. Either the recipient is rounded up or the donor is left with no mass, and
    the other one is carried forward to be paired with the next candidate.
    """

    def transfer_mass(selected: Column, recipient: Column, donor: Column) -> Column:
        mass = recipient["mass"] + donor["mass"]
        rounded_up_state = _sampling_state(
            F.array_append(selected, recipient["fingerprint"]),
            donor.withField("mass", mass - recipient["size"]),
        )
        return F.when(mass >= recipient["size"], rounded_up_state).otherwise(
            _sampling_state(selected, recipient.withField("mass", mass))
        )

    def round_pair(acc: Column, candidate: Column) -> Column:
        selected = acc["winners"]
        residual = acc["residual"]
        gain = F.least(residual["size"] - residual["mass"], candidate["mass"])
        loss = F.least(candidate["size"] - candidate["mass"], residual["mass"])
        residual_receives = (
            _hash_to_uniform(candidate["fingerprint"], level) * (gain + loss) < loss
        )
        return F.when(
            residual_receives, transfer_mass(selected, residual, candidate)
        ).otherwise(transfer_mass(selected, candidate, residual))

    return F.aggregate(
        candidates,
        _sampling_state(F.array().cast("array<long>"), F.expr(NO_RESIDUAL)),
        round_pair,
    )


def _sampling_state(selected: Column, residual: Column) -> Column:
    return F.struct(selected.alias("winners"), residual.alias("residual"))


def _hash_to_uniform(fingerprint: Column, level: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(fingerprint, F.lit(level)), 11) / 2.0**53
