"""Answers to questions about catalog languages and technologies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.functions.periods import post_millis, post_quarter_key, post_time_ok
from trendscope.functions.tags import parse_tags
from trendscope.operators.durations import median_hours
from trendscope.sources.posts import ANSWER, QUESTION


def dated_answers(threads: DataFrame) -> DataFrame:
    """Answers that name their question and have a readable date."""
    return threads.where((F.col("post_type") == ANSWER) & F.col("parent_id").isNotNull() & post_time_ok("created_at"))


def post_answer_volume(threads: DataFrame, catalog: DataFrame, min_period: str = "20151") -> DataFrame:
    """``time, tag, kind, name, answers`` by the tags of the question and the quarter of the answer.

    Answers are counted per question before they meet its tags.  Rows that repeat a question
    add their tags to it but double nothing.
    """
    answers = dated_answers(threads).select("parent_id", post_quarter_key("created_at").alias("time"))
    answers = answers.where(F.col("time") >= F.lit(min_period)).groupBy("parent_id", "time").agg(
        F.count(F.lit(1)).alias("n"))
    tags = threads.where("tags is not null").select(F.col("post_id").alias("parent_id"), F.explode(parse_tags("tags")).alias("tag"))
    tags = tags.join(catalog.select("tag"), "tag", "left_semi").distinct()
    volume = answers.join(tags, "parent_id").groupBy("time", "tag").agg(F.sum("n").alias("answers"))
    return volume.join(catalog, "tag").select("time", "tag", "kind", "name", "answers")


def answer_response_times(threads: DataFrame, catalog: DataFrame, min_period: str = "20151") -> DataFrame:
    """``time, tag, kind, name, questions, answered, median_hours`` by the quarter of the question.

    Rows that repeat a question are one question with their first date and all their tags.  Its first
    answer is the earliest that is not dated before it.
    """
    rows = threads.where((F.col("post_type") == QUESTION) & F.col("tags").isNotNull() & post_time_ok("created_at"))
    asked = rows.groupBy("post_id").agg(F.min("created_at").alias("asked"), F.collect_set("tags").alias("tags"))
    asked = asked.where(post_quarter_key("asked") >= F.lit(min_period))
    answers = dated_answers(threads).select(F.col("parent_id").alias("post_id"), "created_at").distinct()
    first = answers.join(asked.select("post_id", "asked"), "post_id").where("created_at >= asked").groupBy("post_id").agg(
        (post_millis(F.min("created_at")) - post_millis(F.min("asked"))).alias("millis"))
    tags = F.array_distinct(F.flatten(F.transform("tags", parse_tags)))
    questions = asked.join(first, "post_id", "left").select(
        post_quarter_key("asked").alias("time"), "millis", F.explode(tags).alias("tag")).join(
        catalog.select("tag"), "tag", "left_semi")
    counts = questions.groupBy("time", "tag").agg(F.count(F.lit(1)).alias("questions"), F.count("millis").alias("answered"))
    return counts.join(median_hours(questions, ["time", "tag"]), ["time", "tag"], "left").join(catalog, "tag").select(
        "time", "tag", "kind", "name", "questions", "answered", "median_hours")
