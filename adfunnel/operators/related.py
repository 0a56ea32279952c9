"""Jobs that share visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.operators.joins import small_side_join
from adfunnel.operators.keyed import latest_per_key

# Jobs of one visitor that are paired with all others in one group.
JOBS_PER_PART = 1_000


def job_views(raw: DataFrame) -> DataFrame:
    """Distinct (uid, job_id) over current rows of every event type, with the number of jobs that the visitor has seen."""
    seen = latest_per_key(raw.where("job_id IS NOT NULL"), carry=["uid"]).where("uid IS NOT NULL").select("uid", "job_id").distinct()
    return seen.withColumn("seen", F.count(F.lit(1)).over(Window.partitionBy("uid")))


def shared_visitors(views: DataFrame) -> DataFrame:
    """Columns (a, b, shared): number of visitors of both jobs, a before b, for all pairs that have any.

    Every visitor counts.  One who has seen very many jobs, as a crawler has, is dealt to several groups: each pairs
    a part of the jobs with all of them.  Pairs are counted where they arise, before they are shuffled.
    """
    views = views.where("seen > 1").withColumn("parts", F.ceil(F.col("seen") / JOBS_PER_PART).cast("int"))
    left = views.select("uid", F.col("job_id").alias("a"), F.pmod(F.hash("job_id"), "parts").alias("part"))
    right = views.select("uid", F.col("job_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return left.join(right, ["uid", "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def related_jobs(views: DataFrame, top: int = 10) -> DataFrame:
    """Per job the `top` other jobs with the largest similarity: visitors of both, divided by visitors of either.

    `views` comes from `job_views` and is read several times: store it first.  Equal similarities rank by job id.
    """
    audience = views.groupBy("job_id").agg(F.count(F.lit(1)).alias("visitors"))
    pairs = shared_visitors(views)
    for job in ("a", "b"):
        pairs = small_side_join(pairs, audience.select(F.col("job_id").alias(job), F.col("visitors").alias(f"of_{job}")), job, "inner")
    scored = pairs.withColumn("similarity", F.col("shared") / (F.col("of_a") + F.col("of_b") - F.col("shared")))
    ways = [F.struct(F.col(one).alias("job_id"), F.col(other).alias("related_job_id")) for one, other in (("a", "b"), ("b", "a"))]
    listed = scored.select("shared", "similarity", F.inline(F.array(*ways)))
    order = Window.partitionBy("job_id").orderBy(F.desc("similarity"), "related_job_id")
    ranked = listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("job_id", "rank", "related_job_id", "shared", "similarity")
