"""Product search: a word index over titles and the best products for searched terms.

The index has a row per word and product with the word's weight there (BM25), so
a product's score for a term is the sum of its weights for the term's words.

Frequent words have long lists, and most of their products never get near the
top. A term's threshold is the tenth best weight of its best word: ten products
reach it by that word alone. Words are dropped from the search for candidates,
weakest first, as long as their best weights together stay below the threshold:
a product that has only such words can't be in the top ten. They still count for
the candidates that the other words bring in. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import nfc
from ..operators.scalars import with_total
from ..operators.topn import top_n_per_group
from ..session import scratch_path
from ..sources import ShopTables
from .clickstream import clean_events_from, searches_from

TOP = 10
#: BM25: how fast repeated words saturate, and how much long titles are discounted.
K1, B = 1.2, 0.75
#: Scores equal to so many decimals are ties.
DECIMALS = 9


def words_of(text: Column) -> Column:
    """Runs of letters and numbers, lower-cased, in order; accents count."""
    return F.regexp_extract_all(F.lower(nfc(text)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def word_index(products: DataFrame) -> DataFrame:
    """Rows (word, product_id, weight) for the titles of ``products`` (product_id, title)."""
    titles = products.select("product_id", words_of(F.col("title")).alias("words"))
    titles = with_total(titles, titles.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("avg")))
    size = F.size("words") / F.col("avg")
    counted = titles.select("product_id", "n", size.alias("size"), F.explode("words").alias("word")).groupBy(
        "word", "product_id", "n", "size").agg(F.count("*").alias("tf"))
    found = counted.groupBy("word").agg(F.count("*").alias("df"))
    rarity = F.log(1 + (F.col("n") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = rarity * (K1 + 1) * F.col("tf") / (F.col("tf") + K1 * (1 - B + B * F.col("size")))
    return counted.join(found, "word").select("word", "product_id", weight.alias("weight"))


def write_index(index: DataFrame, path: str) -> DataFrame:
    """Write the index sorted by word, so that a lookup reads few files, and return the table."""
    index.repartitionByRange("word", "product_id").sortWithinPartitions("word").write.mode("overwrite").parquet(path)
    return index.sparkSession.read.schema(index.schema).parquet(path)


def best_products(index: DataFrame, terms: DataFrame) -> DataFrame:
    """The ``TOP`` products per ``term``: term, rank, product_id, score. ``terms`` are distinct."""
    asked = terms.select("term", F.explode(F.array_distinct(words_of(F.col("term")))).alias("word"))
    order = [F.col("weight").desc(), F.col("product_id")]
    leaders = top_n_per_group(index, ["word"], order, TOP, "place", ["product_id"]).groupBy("word").agg(
        F.max("weight").alias("best"), F.min(F.when(F.col("place") == TOP, F.col("weight"))).alias("reached"))
    # A term has few words, so its window is small.
    of_term, weakest = Window.partitionBy("term"), Window.partitionBy("term").orderBy("best", "word")
    threshold = F.coalesce(F.max("reached").over(of_term) - 10.0 ** (1 - DECIMALS), F.lit(0.0))
    weighed = asked.join(leaders, "word").select("term", "word", (F.sum("best").over(weakest) >= threshold).alias("leads"))
    leading = weighed.where("leads").join(index, "word").groupBy("term", "product_id").agg(F.sum("weight").alias("score"))
    others = weighed.where("NOT leads").select("term", "word").join(leading.select("term", "product_id"), "term").join(
        index, ["word", "product_id"]).select("term", "product_id", F.col("weight").alias("score"))
    scores = leading.union(others).groupBy("term", "product_id").agg(F.sum("score").alias("score"))
    ranking = [F.round("score", DECIMALS).desc(), F.col("product_id")]
    return top_n_per_group(scores, ["term"], ranking, TOP, "rank", ["product_id"]).select("term", "rank", "product_id", "score")


def product_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten best active products for every term that shoppers searched."""
    t = ShopTables(spark, base)
    index = write_index(word_index(t.products.where("is_active")), scratch_path(spark, "word-index"))
    return best_products(index, searches_from(clean_events_from(t.web_events)).select("term").distinct())
