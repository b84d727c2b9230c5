"""Search of review texts for the words of a lexicon."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import strip_unicode_space
from shopstream.operators.lookup import broadcast_if_small
from shopstream.plans.comments import comment_rows
from shopstream.plans.sql_fragments import CHANGE_ENVELOPE_CTE, int_field
from shopstream.session import new_run_dir, use_job_settings
from shopstream.sinks.files import write_topic
from shopstream.sources.change_feed import feed_changes
from shopstream.sources.tables import read_table

# Characters of a text that are searched as one piece.
PIECE = 256

HIT_SCHEMA = "msg_id long, word string, id long, user_id long, ts_ms long, hits long"


def fold_ascii(text: Column) -> Column:
    """Turn A-Z into a-z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lexicon_hits(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per review message and lexicon word in its text, with the number of start positions.

    Words lose surrounding white space and ASCII case; empty and repeated ones count once or
    not at all.  Every start position meets only the words that share its first two
    characters (or its only one), and the hits are counted before the shuffle.
    """
    words = lexicon.select(fold_ascii(strip_unicode_space(F.col("word"))).alias("word")).where("word <> ''").distinct()
    words = words.withColumn("_head", F.substring("word", 1, 2))
    longest = words.select(F.max(F.length("word"))).first()[0] or 1
    # Pieces overlap by the longest word, so that a word across a border is found where it starts.
    text = comments.where("commentTxt <> ''").select("msg_id", "id", "user_id", "ts_ms",
                                                      fold_ascii(F.col("commentTxt")).alias("_text"))
    pieces = text.withColumn("_from", F.explode(F.sequence(F.lit(1), F.length("_text"), F.lit(PIECE))))
    pieces = pieces.withColumn("_piece", F.substring("_text", F.col("_from"), F.lit(PIECE + longest - 1))).drop("_text")
    starts = pieces.withColumn("_at", F.explode(F.sequence(F.lit(1), F.least(F.length("_piece"), F.lit(PIECE)))))
    starts = starts.withColumn("_rest", F.substring("_piece", F.col("_at"), F.lit(longest))).drop("_piece", "_from", "_at")
    heads = F.array_distinct(F.array(F.substring("_rest", 1, 1), F.substring("_rest", 1, 2)))
    found = starts.withColumn("_head", F.explode(heads)).join(broadcast_if_small(words), "_head")
    found = found.where(F.startswith("_rest", "word"))
    return found.groupBy("msg_id", "word", "id", "user_id", "ts_ms").agg(F.count(F.lit(1)).alias("hits"))


def comment_sensitive_words(spark: SparkSession, data_dir: str, target: str | None = None,
                            kafka_options: dict | None = None, changes: DataFrame | None = None) -> DataFrame:
    """Publish lexicon words found in review texts as JSON messages, for moderators, and return them.

    Without ``kafka_options`` the messages go to the folder ``target`` (a new one by default)
    and are read back from it.
    """
    use_job_settings(spark)
    hits = lexicon_hits(comment_rows(feed_changes(spark, data_dir, changes), None), read_table(spark, data_dir, "lexicon_words"))
    messages = hits.select(F.to_json(F.struct(*hits.columns)).alias("value"))
    if kafka_options:
        write_topic(messages, target or "sensitive_words", kafka_options=kafka_options)
        return hits
    folder = target or new_run_dir(spark, "sensitive_words")
    write_topic(messages, folder)
    return spark.read.schema("value string").parquet(folder).select(
        F.from_json("value", HIT_SCHEMA).alias("hit")).select("hit.*")


# Reference SQL (DuckDB): lexicon words in review texts with their start positions.
SENSITIVE_WORDS_SQL = f"""
WITH {CHANGE_ENVELOPE_CTE},
words AS (
  SELECT DISTINCT translate(regexp_replace(word, '^[\\s\\p{{Z}}\\x{{85}}\\x0B]+|[\\s\\p{{Z}}\\x{{85}}\\x0B]+$', '', 'g'),
                            '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS word FROM lexicon_words),
texts AS (
  SELECT msg_id, ts_ms, json_extract(value, '$.after') AS a,
         translate(json_extract_string(value, '$.after.comment_txt'),
                   '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS txt
  FROM valid WHERE tbl = 'comment_info' AND json_type(value, '$.after') = 'OBJECT'),
found AS (SELECT * FROM texts JOIN words ON word <> '' AND contains(txt, word))
SELECT msg_id, word, {int_field('a', 'id')} AS id, {int_field('a', 'user_id')} AS user_id, ts_ms,
       len([i FOR i IN range(1, length(txt) + 1) IF substr(txt, i, length(word)) = word]) AS hits
FROM found
"""
