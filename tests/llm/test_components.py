from gapwright.llm.jaccard.components import component_labels
from tests.support import settings, tuples


def test_small_graph_avoids_one_read_task_per_shuffle_partition(spark):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    edges_df = spark.range(0, 20, 2, 1).selectExpr("id AS a", "id + 1 AS b")
    sc.setLocalProperty("spark.jobGroup.id", "components")
    try:
        with settings(
            spark,
            {"spark.sql.shuffle.partitions": 30, "spark.sql.adaptive.enabled": False},
        ):
            labels = component_labels(edges_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [label // 2 for _, label in tuples(labels.frame)] == [
        node // 2 for node in range(20)
    ]
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("components")
        for stage in tracker.getJobInfo(job).stageIds
    }
    assert (
        sum(tracker.getStageInfo(stage).numCompletedTasks for stage in stages) < 4 * 30
    )
