"""CSV exports that keep every text, and recorded runs with an unlisted winner."""

from panelcast.operators.runs import materiality
from panelcast.sources import schemas


def test_a_winner_without_an_entry_is_not_material(spark):
    metrics = {"mae": 1.0, "rmse": 1.0, "r2": 0.5}
    run = {"run_id": 1, "winner": "lost", "model_results": [
        {"model": "lasso", "validation": metrics, "test": metrics}]}
    row = materiality(spark.createDataFrame([run], schemas.TABLES["run_metrics"])).first()
    assert (row.champion, row.gain, row.material) == ("lost", None, False)
