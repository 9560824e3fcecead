import numpy as np
import pytest
from pyspark.sql.functions import col

from pedalcast.models import matrix
from pedalcast.models.trees import Shape


@pytest.mark.parametrize("fetched_tasks", [1, 16])
def test_medians_are_exact_while_collecting_few_residuals(
    spark, monkeypatch, fetched_tasks
):
    # Hour 0's middle values are far apart, hour 1's are tied, and one partition has only validation rows.
    demand_expr = "CASE id % 4 WHEN 0 THEN id % 8 * 500 WHEN 1 THEN 100 ELSE pmod(xxhash64(id), 220) * (id % 4 - 1) END"
    df = spark.range(12000, numPartitions=3).selectExpr(
        "id % 4 AS hour", f"{demand_expr} AS demand", "id > 7998 AS held"
    )
    train_pdf = df.where(~col("held")).toArrow().to_pandas()
    trees = [Shape.of({}), Shape.of({1: (0, 1), 2: (0, 0), 3: (0, 2)})]
    original_medians = matrix.MedianPosition.medians
    collected_sizes = []

    def spy_medians(position, residual_counts):
        collected_sizes.append(len(residual_counts))
        return original_medians(position, residual_counts)

    monkeypatch.setattr(matrix.MedianPosition, "medians", spy_medians)
    monkeypatch.setattr(matrix, "MAX_FETCHED_TASKS", fetched_tasks)
    with matrix.TrainingMatrix(df, {"hour": [0.5, 1.5, 2.5]}, 100.0) as train_matrix:
        overall, by_hour = train_matrix.median_residuals(trees)
    assert overall == [train_pdf.demand.median() - 100]
    assert np.array_equal(by_hour, train_pdf.groupby("hour").demand.median() - 100)
    assert max(collected_sizes) < train_pdf.demand.nunique() / 10
