"""The fact table, partitioned so that merge cost scales with the size of the change.

Every load re-reads each series' latest date, which can be years old for a discontinued series.
Each series' latest fact (its *tip*) is therefore stored in a small dedicated partition, which also
provides the high-water marks. Historical facts are partitioned by year and series bucket. A
superseded tip is appended to its historical partition, which is only read or rewritten when it
receives a change dated before the series' high-water mark.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ebbmark.operators.marks import high_water_marks
from ebbmark.session import Stage
from ebbmark.warehouse.table import PARTITION, Table
from ebbmark.warehouse.versions import MIXED_PARTITION, TableVersion


class FactTable(Table):
    def tips(self) -> DataFrame:
        """Return at least each series' latest fact. A restored export is read in full until a merge partitions it."""
        return self.read(partitions=())

    def _laid_out(self, version: TableVersion, rows: DataFrame) -> DataFrame:
        new_df = self._with_stored(
            self._side(self._conformed(version, rows), "new"), version, []
        )
        return self._with_tips(version, new_df, [], self._newest_rules(version))

    def _merged(
        self,
        version: TableVersion,
        changes: DataFrame,
        merge_exprs: Mapping[str, Column],
        stage: Stage,
    ) -> tuple[list[str], DataFrame]:
        changes = stage(changes)
        latest_folders = version.folders_of(())
        late_changes = changes.join(
            high_water_marks(self._scan(version, latest_folders)), "series_id"
        ).where("observation_date < mark")
        stale_folders = version.folders_of(self.partitions_of(late_changes))
        history_folders = [
            folder for folder in stale_folders if folder not in latest_folders
        ]
        return stale_folders, self._with_tips(
            version,
            self._with_stored(changes, version, latest_folders),
            history_folders,
            merge_exprs,
        )

    def _with_tips(
        self,
        version: TableVersion,
        recent_df: DataFrame,
        history_folders: list[str],
        merge_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Merge ``recent_df``, which includes every series' latest date, with the rows in ``history_folders``."""
        # Union in each series' latest key as a marker row (null `old` and `new`) to avoid a join with the facts.
        latest_keys = high_water_marks(recent_df).selectExpr(
            "series_id", "mark AS observation_date", "true AS is_tip"
        )
        rows = self._with_stored(recent_df, version, history_folders)
        combined_df = rows.unionByName(latest_keys, allowMissingColumns=True)
        merged_df = self._paired(
            version,
            combined_df,
            merge_exprs,
            F.max("is_tip").alias("is_tip"),
            row_count=rows.count(),
        )
        # The merged rows are sorted by key, and the writer keeps the tip partition's file open alongside the others.
        return merged_df.withColumn(
            PARTITION, when(col("is_tip"), MIXED_PARTITION).otherwise(col(PARTITION))
        )
