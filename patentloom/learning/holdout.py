"""Shared model utilities: the holdout split, and saving a model with its evaluation metrics."""

import json
import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, right

from patentloom.persistence.location import Location

log = logging.getLogger(__name__)


def is_held_out(publication_number: Column) -> Column:
    """Return whether a patent is in the 20% holdout set, chosen by last digit to stay stable as the store grows."""
    return right(publication_number, lit(1)).isin("0", "5")


@dataclass(frozen=True)
class Fit:
    predictions: DataFrame
    #: Evaluation metrics on the holdout set. A metric is None if there was no data to compute it on.
    quality: dict[str, float | None]
    #: None if there was no training data.
    model: PipelineModel | None

    def save(self, folder: str) -> "Fit":
        """Write ``model`` and ``quality.json`` into a new folder."""
        if self.model is not None:
            self.model.save(f"{folder}/model")
        (Location(self.predictions.sparkSession, folder) / "quality.json").create(
            json.dumps(self.quality)
        )
        log.info("held-out quality of the model in %s: %s", folder, self.quality)
        return self
