"""URL filter: listed host and path rules first, boosted trees for all other URLs.

The trees judge a URL by its letters alone: length, depth, share of digits,
entropy, number of parameters, and how often URLs with the same host suffix were
allowed.  They learn from URLs whose verdict is known.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from revlens.llm.quality import in_memory_if_small
from revlens.llm.text import lower_ascii

# The classifier is fitted on this many different labelled URLs, drawn by hash.
TRAINING_URLS = 20_000
TREES, DEPTH = 20, 3
# A suffix rate counts as this many more URLs with the mean rate.
SUFFIX_PRIOR = 20.0

FEATURES = [
    "length", "host_length", "path_length", "depth", "labels", "hyphens",
    "digit_share", "entropy", "parameters", "suffix_rate",
]


def host(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for null or a URL without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule, written ``host/path``, that fits the host or a parent domain and starts the path."""

    def fits(rule: str) -> Column:
        domain, slash, rest = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)

    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    characters = F.filter(F.split(text, ""), lambda c: c != "")
    size = F.greatest(F.size(characters), F.lit(1))
    counts = F.transform(F.array_distinct(characters), lambda c: F.size(characters) - F.size(F.array_remove(characters, c)))
    return F.aggregate(counts, F.lit(0.0), lambda total, n: total - n / size * F.log2(n / size))


def _suffix() -> Column:
    return F.substring_index("host", ".", -1)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features that a URL's text gives; reads ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    count = lambda text, mark: F.char_length(text) - F.char_length(F.translate(text, mark, ""))
    return urls.withColumns({
        "length": F.char_length(url).cast("double"),
        "host_length": F.char_length("host").cast("double"),
        "path_length": F.char_length("path").cast("double"),
        "depth": count(F.col("path"), "/").cast("double"),
        "labels": count(F.col("host"), ".").cast("double"),
        "hyphens": count(url, "-_").cast("double"),
        "digit_share": count(url, "0123456789") / F.greatest(F.char_length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.when(query != "", count(query, "&") + 1).otherwise(0).cast("double"),
        "suffix": _suffix(),
    })


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """host, path, rule and verdict for every URL.

    ``rules`` maps ``host/path`` to "allow" or "block".  URLs that a rule fits take
    its verdict and are the labelled examples for the trees, which judge the
    rest.  Returns the columns of ``pages`` in the struct ``page``, then host, path,
    rule (null where none fits), verdict and score, the chance of "allow" by the
    trees (null where a rule decides).  A null URL is judged as an empty one.  With
    no labelled URLs, or with labels of one kind only, the rest gets ``default``.
    """
    urls = pages.select(F.struct("*").alias("page"), F.col("url").cast("string").alias("url"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", longest_rule(rules, F.col("host"), F.col("path")))
    verdicts = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule)) if rules else F.lit(None)
    urls = urls.withColumn("listed", F.element_at(verdicts, F.col("rule")) if rules else F.lit(None).cast("string"))

    labelled = urls.filter("listed is not null").select("url", "host", "path", (F.col("listed") == "allow").cast("double").alias("label"))
    # A URL on many pages teaches no more than any other.
    labelled = labelled.distinct().checkpoint()
    sums = labelled.groupBy(_suffix().alias("suffix")).agg(F.sum("label").alias("allowed"), F.count("*").alias("n"))
    sums = in_memory_if_small(sums)
    allowed, n = sums.agg(F.sum("allowed"), F.sum("n")).first()
    if not n or allowed in (0, n):
        return urls.select("page", "host", "path", "rule", F.coalesce("listed", F.lit(default)).alias("verdict"), F.lit(None).cast("double").alias("score"))
    prior = allowed / n * SUFFIX_PRIOR

    # A training URL's own label stays out of its suffix rate.
    others = (F.col("allowed") - F.col("label") + prior) / (F.col("n") - 1 + SUFFIX_PRIOR)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = lexical_features(labelled.orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS)).join(sums, "suffix").withColumn("suffix_rate", others)
    training = assembler.transform(sample).select("features", "label").coalesce(1)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=32, seed=11).fit(training)

    rate = (F.coalesce("allowed", F.lit(0.0)) + prior) / (F.coalesce("n", F.lit(0)) + SUFFIX_PRIOR)
    rows = lexical_features(urls).join(sums, "suffix", "left").withColumn("suffix_rate", rate)
    judged = model.transform(assembler.transform(rows))
    by_trees = F.when(F.col("prediction") > 0.5, "allow").otherwise("block")
    score = F.when(F.col("listed").isNull(), F.get(_probabilities(judged), F.lit(1)))
    return judged.select("page", "host", "path", "rule", F.coalesce("listed", by_trees).alias("verdict"), score.alias("score"))


def _probabilities(judged: DataFrame) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(judged["probability"])
