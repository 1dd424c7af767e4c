"""Words that set badly rated reviews apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import folded_text
from tillroll.operators.resolve import resolved_products
from tillroll.sources.tables import read_table

LOW_RATING = 2
WORD = r"[\p{L}\p{M}\p{N}]+"


def telling_words(reviews: DataFrame, groups: list[str]) -> DataFrame:
    """Every word of a low review per group, with the log ratio of its share in low and in other reviews.

    ``reviews`` has the ``groups`` columns, ``rating`` and ``review_text``.
    """
    low = F.col("rating") <= LOW_RATING
    count = lambda kind: (F.count(F.when(low, 1)).alias(f"low_{kind}"), F.count(F.when(~low, 1)).alias(f"other_{kind}"))
    words = F.array_distinct(F.regexp_extract_all(folded_text("review_text"), F.lit(WORD), F.lit(0)))
    found = reviews.select(*groups, "rating", F.explode(words).alias("word")).groupBy(*groups, "word").agg(*count("reviews"))
    totals = reviews.groupBy(*groups).agg(*count("total"))
    share = lambda kind: (F.col(f"{kind}_reviews") + 0.5) / (F.col(f"{kind}_total") + 1)
    return found.where("low_reviews > 0").join(totals, groups).withColumn("excess", F.log(share("low") / share("other")))


def low_rating_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of low reviews per product category, and how typical of low ratings they are."""
    categories = resolved_products(read_table(spark, root, "products")).select("product_id", "category")
    reviews = read_table(spark, root, "product_reviews").where("rating is not null").select("product_id", "rating", "review_text")
    return telling_words(reviews.join(categories, "product_id"), ["category"])


LOW_RATING_WORDS_SQL = """
with c as (select product_id, arg_min(category, (price, cogs, product_name, category)) as category from products group by 1)
, r as (select review_id, category, rating <= 2 as low, review_text from product_reviews join c using (product_id) where rating is not null)
, w as (select distinct review_id, category, low,
               unnest(regexp_extract_all(nfc_normalize(lower(nfc_normalize(review_text))), '[\\p{L}\\p{M}\\p{N}]+')) as word from r)
, n as (select category, word, count(*) filter (where low) as low_reviews, count(*) filter (where not low) as other_reviews from w group by all)
, t as (select category, count(*) filter (where low) as low_total, count(*) filter (where not low) as other_total from r group by all)
select category, word, low_reviews, other_reviews, low_total, other_total,
       ln(((low_reviews + 0.5) / (low_total + 1)) / ((other_reviews + 0.5) / (other_total + 1))) as excess
from n join t using (category) where low_reviews > 0
"""
