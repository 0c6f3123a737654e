"""Mixing documents to target token shares of domains they belong to in part.

A classifier trained on labelled documents gives every document a probability for each
domain. A document taken `rate` times adds rate * tokens * probability to a domain's
expected tokens. Of all rates that give the domains their totals, those closest to 1 are
taken: 1 plus the document's probabilities times one slope per domain, or the lowest rate if
that is more. The slopes are found by Newton steps, which treat scarce and large domains
alike. A step needs a few sums over the corpus, and nothing is kept per document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.quality import COMMON_WORDS
from voltaic.llm.storage import staged
from voltaic.llm.tokens import text_encoder

MAX_LABELLED = 20_000
MAX_STEPS = 60
STEPS_PER_TOTAL = 6
TOLERANCE = 0.002
# Keeps the steps finite where a domain's documents are all at the lowest rate.
DAMPING = 1e-7
# a to z, and the letters with accents of Western European languages.
LETTERS = [*range(0x61, 0x7B), *range(0xDF, 0x100)]


@dataclass
class MixturePlan:
    """The domains, their classifier (or fixed probabilities if the labels name fewer than two
    domains), the lowest rate, the slope of the rates in each domain's probability, the
    domains' expected tokens at these rates, as shares of the corpus, and the measured documents.
    Tokens are ids of `tokenizer_file`, or words without one."""

    domains: list[str]
    classifier: LogisticRegressionModel | None = None
    fixed: list[float] = field(default_factory=list)
    lowest: float = 0.0
    slopes: np.ndarray | None = None
    shares: np.ndarray | None = None
    tokenizer_file: str | None = None
    members: DataFrame | None = None


def _with_domains(docs: DataFrame, plan: MixturePlan) -> DataFrame:
    """Add `tokens` and `probabilities` (per domain) to doc.* rows."""
    counted = _featured(docs, plan.tokenizer_file)
    if plan.classifier is None:
        return counted.select("doc", "tokens", F.lit(plan.fixed).alias("probabilities"))
    return plan.classifier.transform(counted).select(
        "doc", "tokens", vector_to_array("probability").alias("probabilities"))


def _featured(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The documents without their text as a struct `doc`, their token counts and the
    classifier's features: the shares of letters (case aside) and of frequent function words."""
    common = {w: i for i, w in enumerate(COMMON_WORDS)}

    @F.pandas_udf("tokens long, features array<double>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        sizes, found = [], []
        for text in texts:
            words = (text or "").lower().split()
            used = np.bincount([common[w] for w in words if w in common], minlength=len(common))
            letters = np.frombuffer("".join(words).encode("latin-1", "replace"), np.uint8)
            spread = np.bincount(letters, minlength=256)[LETTERS]
            sizes.append(text_encoder(tokenizer_file).count(text) if tokenizer_file else len(words))
            found.append(np.concatenate([used / max(len(words), 1), spread / max(len(letters), 1)]))
        return pd.DataFrame({"tokens": sizes, "features": found})

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return (docs.select(F.struct(*others, F.lit(True).alias("_")).alias("doc"), measured("text").alias("m"))
            .select("doc", "m.tokens", array_to_vector("m.features").alias("features")))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """The documents of up to `most` labelled ids, chosen by a hash. The ids are sent to the
    documents, which are not shuffled."""
    chosen = labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")


def fit_mixture(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], *, lowest: float = 0.0,
                tokenizer_file: str | None = None) -> MixturePlan:
    """Plan rates that give each domain of `targets` its share of tokens.

    `docs` needs text, `labelled` text and domain: a sample of bounded size, as `labelled_sample`
    takes it, from which the classifier learns. Rows of other domains are skipped. The
    expected total stays that of the corpus; with a `lowest` rate it is the smallest total at
    which no domain has to shrink below that rate. Raises ValueError if no rates reach the
    shares, as for a domain that no document may belong to; a corpus without words has none to
    reach.
    """
    plan = MixturePlan(sorted(targets), lowest=lowest, tokenizer_file=tokenizer_file)
    wanted = np.array([targets[d] for d in plan.domains]) / sum(targets.values())
    number = F.array_position(F.lit(plan.domains), F.col("domain")) - 1
    sample = (labelled.where(F.col("domain").isin(plan.domains) & F.col("text").isNotNull())
              .select("text", number.cast("double").alias("label")))
    sample = staged(_featured(sample).select("doc.label", "features"), "labelled-features")
    found = {int(r.label): r["count"] for r in sample.groupBy("label").count().collect()}
    if len(found) > 1:
        plan.classifier = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=50).fit(sample)
    else:
        plan.fixed = [float(i in found) if found else 1 / len(wanted) for i in range(len(wanted))]

    plan.members = members = staged(_with_domains(docs, plan), "domain-members")
    k = len(wanted)

    def measure(slopes: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """At these slopes, per token of the corpus: the potential whose gradient is the domains'
        expected tokens, these tokens, and how they change with the slopes."""
        lowest = plan.lowest

        def moments(frames):
            total = np.zeros(2 + k + k * k)
            for frame in frames:
                if len(frame):
                    p = np.zeros((len(frame), k))
                    given = np.stack(frame["probabilities"])
                    p[:, :given.shape[1]] = given
                    tokens, free = frame["tokens"].to_numpy(float), 1 + p @ slopes
                    rate = np.maximum(lowest, free)
                    moving = tokens * (free >= lowest)
                    total += np.concatenate([[tokens.sum(), tokens @ (rate * free - rate**2 / 2)],
                                             (tokens * rate) @ p, ((p * moving[:, None]).T @ p).ravel()])
            yield pd.DataFrame({"at": range(len(total)), "value": total})

        rows = members.select("tokens", "probabilities").mapInPandas(moments, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
        total = np.zeros(2 + k + k * k)
        for at, value in rows:
            total[at] = value
        total[1:] /= max(total[0], 1.0)
        return total[1], total[2:2 + k], total[2 + k:].reshape(k, k) if total[0] else np.zeros((0, 0))

    plan.slopes = np.zeros(k)
    potential, plan.shares, change = measure(plan.slopes)
    if not change.size:
        return plan
    if lowest:
        wanted = wanted * np.max(lowest * plan.shares / np.maximum(wanted, 1e-9))
    step, size = None, 1.0
    for i in range(1, MAX_STEPS + 1):
        if np.abs(plan.shares - wanted).max() < TOLERANCE:
            return plan
        if lowest and i % STEPS_PER_TOTAL == 0:
            # Documents of other domains add to one that cannot shrink: the total has to grow.
            wanted = wanted * max(1.0, np.max(plan.shares / np.maximum(wanted, 1e-9)))
            step = None
        if step is None:
            step, size = np.linalg.solve(change + DAMPING * np.eye(k),
                                         wanted - plan.shares - DAMPING * plan.slopes), 1.0
        slopes = plan.slopes + size * step
        found = measure(slopes)
        before, after = (v - wanted @ s + DAMPING / 2 * s @ s for v, s in ((potential, plan.slopes), (found[0], slopes)))
        if after <= before + 1e-12:
            plan.slopes, step = slopes, None
            potential, plan.shares, change = found
        else:
            size /= 4
    raise ValueError(f"no rates give the domains {plan.domains} their shares: wanted {wanted}, reached {plan.shares}")


def _rate(plan: MixturePlan) -> F.Column:
    """How often to take documents of the given `probabilities`, which may lack the last domains."""
    free = F.lit(1.0)
    for i, slope in enumerate(plan.slopes.tolist()):
        free += F.coalesce(F.get("probabilities", F.lit(i)), F.lit(0.0)) * slope
    return F.greatest(F.lit(float(plan.lowest)), free)


_ADDED = ["tokens", "probabilities", "rate"]


def rated_members(plan: MixturePlan) -> DataFrame:
    """The documents that the plan was fitted on, without their text, rated as by `with_rates`.
    They were measured then and are not measured again."""
    names = [c for c in plan.members.schema["doc"].dataType.names if c not in ("_", *_ADDED)]
    return plan.members.withColumn("rate", _rate(plan)).select(*[F.col(f"doc.`{c}`") for c in names], *_ADDED)


def with_rates(docs: DataFrame, plan: MixturePlan) -> DataFrame:
    """Add tokens, probabilities (by domain, in the plan's order) and rate to every document.

    `docs` needs text; clashing names in it are replaced. A null or empty text has no tokens
    and the rate of its probabilities; repeated rows are each rated; no documents give no rows.
    """
    whole = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("whole"), "text")
    return _with_domains(whole, plan).withColumn("rate", _rate(plan)).select(
        *[F.col(f"doc.whole.`{c}`") for c in docs.columns if c not in _ADDED], *_ADDED)


def mix(docs: DataFrame, plan: MixturePlan) -> DataFrame:
    """Take every document as often as its rate says, in the same columns. The fraction of a
    rate is drawn by a hash of the text, so a second run takes the same documents."""
    names = [f"`{c}`" for c in docs.columns]
    draw = F.pmod(F.xxhash64("doc.text", F.lit(7)), F.lit(1 << 20)) / (1 << 20)
    rated = with_rates(docs.select(F.struct(*names).alias("doc"), "text"), plan)
    times = F.floor(F.col("rate") + draw).cast("int")
    return (rated.withColumn("copy", F.explode(F.array_repeat(F.lit(1), times)))
            .select(*[F.col(f"doc.{c}") for c in names]))
