"""Sampling rates that mix documents to target weights of domains.

A document need not belong to one domain. A naive Bayes classifier, learned from a table of labelled texts, gives
its posterior probability for each domain, so it brings tokens to several. The rates are the nonnegative least-squares
answer to: over all documents, rate x tokens x posterior adds up to each domain's target. Projected gradient steps find
it; each step is one aggregation over the documents and moves every rate by its posteriors times the domains'
remaining gaps, so nothing but one number for each domain leaves the cluster.

Words are split at white space and lower-cased. Null texts count as empty, have no tokens and follow the
domains' shares. Texts without a label teach nothing; documents without any labelled text are an error. Repeated rows keep a
rate each, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.sampling import sample_by_id
from tidewater.session import run_dir

BUCKETS = 1 << 15
MAX_DOMAINS = 200


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def _words(text: Column) -> Column:
    return F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"\s+")


def fit_domains(labelled: DataFrame, sample_rows: int = 2000) -> tuple[list[str], list[float], DataFrame]:
    """The domains of ``labelled`` (id, text, domain), the log share of each, and a table (bucket, w0, w1, ...) of the log frequency of
    words in each. Shares come from all labelled rows, frequencies from at most ``sample_rows`` of each domain, which ones
    depends on the id's hash alone."""
    known = labelled.where("text is not null and domain is not null")
    shares = known.groupBy("domain").count().orderBy("domain").limit(MAX_DOMAINS + 1).collect()
    if not 0 < len(shares) <= MAX_DOMAINS:
        raise ValueError(f"mixing needs 1 to {MAX_DOMAINS} labelled domains")
    domains, total = [r["domain"] for r in shares], sum(r["count"] for r in shares)
    sample = sample_by_id(known.select("id", "text", "domain"), sample_rows, by="domain")
    counts = (sample.select("domain", F.explode(_words(F.col("text"))).alias("word"))
              .groupBy(_bucket(F.col("word")).alias("bucket")).pivot("domain", domains).count()
              .toDF("bucket", *(f"n{k}" for k in range(len(domains)))))
    path = run_dir(labelled.sparkSession, "domain-words")
    counts.write.parquet(path)
    counts = labelled.sparkSession.read.parquet(path)
    sums = counts.agg(*(F.sum(f"n{k}") for k in range(len(domains)))).first()
    smooth = 0.1
    every = labelled.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    weights = every.join(counts, "bucket", "left").select(
        "bucket", *(F.log((F.coalesce(f"n{k}", F.lit(0)) + smooth) / ((n or 0) + smooth * BUCKETS)).alias(f"w{k}")
                    for k, n in enumerate(sums)))
    return domains, [math.log(r["count"] / total) for r in shares], weights


def domain_posteriors(docs: DataFrame, model: tuple[list[str], list[float], DataFrame]) -> DataFrame:
    """``docs`` (doc_id, source, text) as (doc_id, source, text_hash, tokens, copies, p0, p1, ...), where ``copies`` counts rows that are the
    same in all of them."""
    domains, shares, weights = model
    numbers = range(len(domains))
    # Hashed before the texts are split: next to the words, the whole text would be hashed again for each of them.
    hashed = docs.select("doc_id", "source", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    words = hashed.select("doc_id", "source", "text_hash", F.posexplode(_words(F.col("text"))).alias("at", "word"))
    # The weights have a row for each of BUCKETS buckets, whatever the corpus.
    scored = (words.select("doc_id", "source", "text_hash", "at", (F.col("word") != "").alias("real"),
                           _bucket(F.col("word")).alias("bucket"))
              .join(F.broadcast(weights), "bucket")
              .groupBy("doc_id", "source", "text_hash")
              .agg(F.count_if(F.col("at") == 0).alias("copies"), F.count_if("real").alias("tokens"),
                   *(F.sum(F.when(F.col("real"), F.col(f"w{k}")).otherwise(0.0)).alias(f"s{k}") for k in numbers)))
    logs = [F.col(f"s{k}") / F.col("copies") + shares[k] for k in numbers]
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    scored = scored.select("doc_id", "source", "text_hash", "copies", (F.col("tokens") / F.col("copies")).alias("tokens"),
                           *(F.exp(log - top).alias(f"e{k}") for k, log in enumerate(logs)))
    total = reduce(Column.__add__, (F.col(f"e{k}") for k in numbers))
    return scored.select("doc_id", "source", "text_hash", F.col("tokens").cast("long").alias("tokens"), "copies",
                         *((F.col(f"e{k}") / total).alias(f"p{k}") for k in numbers))


def fit_rates(members: DataFrame, targets: list[float], tolerance: float = 1e-6,
              max_steps: int = 100, max_gap: float = 1e-3) -> tuple[Column, list[float]]:
    """The rate of each row of ``members`` as a column, and the expected tokens of each domain at these rates. ``targets`` are weights of the
    domains; their sum stands for all tokens there are. Rates that miss a target by more than ``max_gap`` of all tokens are an error."""
    numbers = range(len(targets))
    tokens = F.col("tokens") * F.col("copies")
    mass = members.agg(*(F.sum(tokens * F.col(f"p{k}")) for k in numbers)).first()
    mass = [m or 0.0 for m in mass]
    wanted = [sum(mass) * t / sum(targets) for t in targets]
    rate, expected = F.lit(1.0), mass
    for _ in range(max_steps):
        gaps = [w - e for w, e in zip(wanted, expected)]
        if max(map(abs, gaps)) <= tolerance * sum(mass):
            break
        # A domain's gap over its tokens is the largest step that can't overshoot.
        step = reduce(Column.__add__, (F.col(f"p{k}") * (gap / mass[k] if mass[k] else 0.0) for k, gap in enumerate(gaps)))
        rate = F.greatest(F.lit(0.0), rate + step)
        before, expected = expected, [e or 0.0 for e in members.agg(
            *(F.sum(tokens * F.col(f"p{k}") * rate) for k in numbers)).first()]
        if max(abs(b - e) for b, e in zip(before, expected)) <= 0.01 * tolerance * sum(mass):
            break
    # A domain that is to vanish is approached ever more slowly, so a small rest is no failure.
    if max(abs(w - e) for w, e in zip(wanted, expected)) > max_gap * sum(mass):
        raise RuntimeError(f"no rates meet the targets within {max_steps} steps: expected tokens {expected}, wanted {wanted}")
    return rate, expected


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """One row per row of ``docs`` (doc_id, source, text): its id and source, likeliest ``domain`` and that domain's posterior, ``tokens``, ``rate`` (how often the
    mix takes the document on average) and ``takes`` (how often this mix takes it, the rate rounded up or down by the
    text's hash). Domains without a target get none. A target for a domain without labelled texts is an error."""
    if docs.isEmpty():
        return docs.select("doc_id", "source", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("domain", "string"), ("posterior", "double"), ("tokens", "long"), ("rate", "double"), ("takes", "long"))])
    model = fit_domains(labelled)
    domains = model[0]
    if missing := [d for d, target in targets.items() if target and d not in domains]:
        raise ValueError(f"no labelled texts of {missing}, which have targets")
    path = run_dir(docs.sparkSession, "domain-members")
    domain_posteriors(docs, model).write.parquet(path)
    members = docs.sparkSession.read.parquet(path)
    rate, _ = fit_rates(members, [float(targets.get(d, 0.0)) for d in domains])
    best = F.greatest(*(F.struct(F.col(f"p{k}").alias("p"), F.lit(d).alias("domain")) for k, d in enumerate(domains)),
                      F.struct(F.lit(-1.0).alias("p"), F.lit(domains[0]).alias("domain")))
    chance = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1 << 20)) / float(1 << 20)
    return (members.select("doc_id", "source", best.alias("best"), "tokens", rate.alias("rate"), "copies", chance.alias("chance"))
            .select("doc_id", "source", "best.domain", F.col("best.p").alias("posterior"), "tokens", "rate",
                    F.floor(F.col("rate") + F.col("chance")).alias("takes"),
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy"))
