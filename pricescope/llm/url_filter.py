"""URL filters: fixed host and path rules, and token rules mined from labels.

Frequent token combinations of labelled URLs are mined with FP-growth.  Those
that point to a bad page with enough confidence and support become rules, and
an inverted index from each rule's rarest token finds the URLs it matches.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The item that marks a bad page among its URL's tokens; no token has a colon.
BAD = "label:bad"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z in lower case, and the path up to ``?`` or ``#``; empty if there is none."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"(?s)^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def url_tokens(url: Column) -> Column:
    """The distinct runs of letters and digits of a URL, without plain numbers and single characters."""
    parts = F.split(F.lower(F.coalesce(url, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(parts, lambda part: part.rlike(r"..") & ~part.rlike(r"^\d+$")))


def label_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame, least_chars: int = 40) -> DataFrame:
    """Which pages (page_id, url, html) hold toxic text, by the labels (doc_id, toxic) of documents (doc_id, text) with the same lines.

    Returns (url, bad) for each page that shares a line of ``least_chars``
    characters or more with a labelled document.  Lines of both toxic and clean
    documents say nothing.  A page is bad if most of its telling lines are.
    """
    def lines(frame: DataFrame, text: Column, *keep: str) -> DataFrame:
        line = frame.select(*keep, F.explode(F.split(text, "\n")).alias("line")).withColumn("line", F.btrim("line"))
        return line.where(F.length("line") >= least_chars).select(*keep, F.xxhash64("line").alias("line"))

    plain = F.regexp_replace("html", r"<[^>]*>", "\n")
    for entity, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        plain = F.replace(plain, F.lit(entity), F.lit(character))
    judged = lines(documents, F.col("text"), "doc_id").join(labels.select("doc_id", (F.col("toxic") == 1).alias("bad")), "doc_id")
    telling = judged.groupBy("line").agg(F.min("bad").alias("bad"), F.max("bad").alias("some")).where("bad = some").drop("some")
    return (lines(pages, plain, "page_id", "url").distinct().join(telling, "line").groupBy("page_id", "url")
            .agg((F.avg(F.col("bad").cast("int")) > 0.5).alias("bad")).select("url", "bad"))


def mine_rules(labelled: DataFrame, support: float = 0.002, confidence: float = 0.7, least_urls: int = 20) -> DataFrame:
    """Token sets that mark bad URLs: (tokens, confidence, support), from rows (url, bad).

    A rule needs ``support`` of all labelled URLs, and ``least_urls`` of them,
    to hold its tokens and be bad, and ``confidence`` of the URLs with its
    tokens to be bad.  Rows with a null in either column are ignored.
    """
    marked = labelled.where("url is not null and bad is not null").select(
        F.concat(url_tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items"))
    marked = marked.checkpoint()
    n_urls = marked.count()
    if n_urls < least_urls:
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, confidence double, support double")
    rules = FPGrowth(itemsCol="items", minSupport=max(support, least_urls / n_urls), minConfidence=confidence).fit(marked).associationRules
    return rules.where(F.col("consequent")[0] == BAD).select(F.col("antecedent").alias("tokens"), "confidence", "support")


def filter_urls(pages: DataFrame, fixed: list[tuple[str, str]], rules: DataFrame) -> DataFrame:
    """Judges every row of ``pages`` (page_id, url): its host, path, fixed rule and verdict, allow or block.

    ``fixed`` lists (verdict, rule), a rule being a host and the start of a
    path, like ``example.com/en/``.  It fits the host and its subdomains.  The
    longest that fits decides; without one, a URL with all tokens of a mined
    rule is blocked.  Null URLs are allowed.  Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(fixed, key=lambda entry: len(entry[1])):
        name, slash, start = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + start)
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("fixed", choice)

    items = judged.where("fixed is null").select("url", url_tokens(F.col("url")).alias("has")).distinct()
    uses = rules.select("tokens", F.explode("tokens").alias("token"))
    counts = (items.select(F.explode("has").alias("token")).join(uses.select("token").distinct(), "token", "left_semi")
              .groupBy("token").count())
    index = uses.join(counts, "token").groupBy("tokens").agg(F.min(F.struct("count", "token")).alias("rarest"))
    matched = (items.select("url", "has", F.explode("has").alias("token"))
               .join(index.select("tokens", F.col("rarest.token").alias("token")), "token")
               .where(F.size(F.array_except("tokens", "has")) == 0).select("url").distinct().withColumn("matched", F.lit(True)))
    return judged.join(matched, "url", "left").select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", F.when(F.col("matched"), "block"), F.lit("allow")).alias("verdict"))
