"""Sample a corpus so that its sources, languages and topics have chosen weights.

Iterative proportional fitting rakes the token counts of all (source, language,
topic) cells to the target marginals. The result is one factor per source, per
language and per topic; a document's probability is the product of its three.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import textarrays as ta
from ledgerlens.llm.staging import saved

MARGINALS = ("source", "lang", "topic")
TOPIC_BITS = 3


def with_topic(docs: DataFrame) -> DataFrame:
    """doc_id, source, lang, ``tokens`` (words) and a ``topic`` found from the text.

    A text's topic is the side of TOPIC_BITS fixed random planes on which its
    distinct words lie together: texts that share most words share the topic.
    Null and empty texts have no tokens and topic 0.
    """

    def run(batches):
        for batch in batches:
            offsets, data = ta.text_bytes(batch.column("text"))
            for a, b in ta.slices(offsets):
                part, bounds = data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
                starts, ends, owner = ta.words(part, bounds)
                keys = ta.spans(ta.byte_prefix(ta.LOWER[part]), starts, ends)
                topic = np.zeros(b - a, np.int64)
                for bit in range(TOPIC_BITS):
                    side = ((keys >> np.uint64(20 + bit)) & np.uint64(1)).astype(np.float64) * 2 - 1
                    topic |= (np.bincount(owner, side, b - a) > 0).astype(np.int64) << bit
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(a, b - a) for c in ("doc_id", "source", "lang")),
                     pa.array(topic, pa.int64()), pa.array(np.bincount(owner, minlength=b - a), pa.int64())],
                    names=["doc_id", "source", "lang", "topic", "tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                        F.col("lang").cast("string"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, source string, lang string, topic long, tokens long"))


def tempered(cells: DataFrame, name: str, power: float) -> DataFrame:
    """Target shares of one marginal: its own shares raised to ``power``, so below 1 evens them out."""
    raised = cells.groupBy(name).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share"))
    return raised.crossJoin(F.broadcast(raised.agg(F.sum("share").alias("all")))).select(
        name, (F.col("share") / F.col("all")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 8) -> DataFrame:
    """Give each cell the ``weight`` that its tokens need to meet all target shares.

    ``cells``: the MARGINALS and ``tokens``; ``targets``: per marginal a table
    of its values and their ``share``. One round fits each marginal once. The
    cells stay distributed, as there may be millions of sources.
    """
    cells = cells.withColumn("weight", F.lit(1.0))
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    for _ in range(rounds):
        for name in MARGINALS:
            now = cells.groupBy(name).agg(F.sum(F.col("tokens") * F.col("weight")).alias("__now"))
            factor = (now.join(targets[name], now[name].eqNullSafe(targets[name][name]), "left")
                      .select(now[name].alias("__value"),
                              (F.coalesce("share", F.lit(0.0)) * total / F.col("__now")).alias("__factor")))
            cells = (cells.join(factor, F.col(name).eqNullSafe(F.col("__value")))
                     .withColumn("weight", F.col("weight") * F.col("__factor")).drop("__value", "__factor"))
        # each round starts from a written table, so the plan doesn't grow
        cells = saved(cells, "raked-cells")
    return cells


def mix(docs: DataFrame, targets: dict[str, float | DataFrame], seed: int = 17) -> DataFrame:
    """Sample documents by probabilities that meet the target weights.

    ``targets``: for each marginal a table of its values and their ``share`` of
    all tokens (values that it lacks get none), or the power that the corpus's
    own shares are raised to; 1 leaves them as they are. The largest weight gets probability 1, so
    the sample is the largest one without repeats. ``copies`` tells how often
    each document stands in a mix of the corpus's own size, which meets the same
    weights by repeating documents of small groups instead of dropping most
    others. Returns doc_id, the marginals, ``tokens``, ``probability``,
    ``sampled`` and ``copies``; the last two follow from the doc_id and ``seed`` alone. Documents without words weigh nothing and
    are not sampled. Null sources and languages are values of their own.
    """
    tokens = saved(with_topic(docs), "mixing-tokens")
    cells = saved(tokens.where("tokens > 0").groupBy(*MARGINALS).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    # every round reads the targets, so they are worked out once
    wanted = {m: t if isinstance(t, DataFrame) else tempered(cells, m, t) for m, t in targets.items()}
    raked = rake(cells, {m: saved(wanted[m], f"target-{m}") for m in MARGINALS})
    top = raked.agg(F.max("weight")).first()[0] or 1.0
    weights = raked.select(*[F.col(m).alias(f"__{m}") for m in MARGINALS],
                           (F.col("weight") / top).alias("__probability"), F.col("weight").alias("__weight"))
    match = [F.col(m).eqNullSafe(F.col(f"__{m}")) for m in MARGINALS]
    probability = F.when(F.col("tokens") > 0, F.col("__probability")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    weight = F.when(F.col("tokens") > 0, F.col("__weight")).otherwise(0.0)
    return (tokens.join(weights, match[0] & match[1] & match[2], "left")
            .select("doc_id", *MARGINALS, "tokens", probability.alias("probability"),
                    (draw < probability).alias("sampled"),
                    (F.floor(weight) + (draw < weight - F.floor(weight)).cast("long")).alias("copies")))
