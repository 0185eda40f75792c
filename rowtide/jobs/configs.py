"""Load and validate a fleet's configurations and their edits, storing each validation result."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lead

from rowtide.operators.rule_sets import (
    CONFIG_VALIDATION_SCHEMA,
    EditedRules,
    FleetRules,
    validate_configs,
)
from rowtide.sinks.tables import StoredTable
from rowtide.sources.tables import read_landing_folder
from rowtide.workspace import materialize, scratch_scope

_log = logging.getLogger(__name__)


def load_fleet_rules(
    configs: DataFrame, folder: str, by_name: bool = False
) -> FleetRules:
    """Return the rules of the valid configurations, writing all validation results to ``<folder>/configs``.

    With ``by_name``, rules may reference columns by name and must be resolved by ``NamedRules`` before use.
    """
    schema = f"config_id bigint, source_id bigint, {CONFIG_VALIDATION_SCHEMA}"
    validation_table = StoredTable(configs.sparkSession, f"{folder}/configs", schema)
    validation_table.replace(
        validate_configs(
            configs.select("config_id", "source_id", "config_text"), by_name
        )
    )
    fleet_rules = FleetRules(validation_table.read())
    if fleet_rules.rejected_count:
        _log.warning(
            "%d invalid configurations forward nothing; see %s",
            fleet_rules.rejected_count,
            validation_table.folder,
        )
    return fleet_rules


class ConfigHistory:
    """Track configurations and the edits that land in ``edits_folder`` as ``config_versions``.

    An edit replaces a forwarder's entire configuration for events received at or after its ``valid_from``.
    Invalid edits and edits for unknown forwarders are ignored. ``versions`` stores each edit's validation result.
    """

    def __init__(self, configs: DataFrame, edits_folder: str, folder: str):
        self.spark = configs.sparkSession
        self.edits_folder = edits_folder
        self.originals = load_fleet_rules(configs, folder).checked
        schema = f"version_id bigint, config_id bigint, valid_from timestamp_ntz, {CONFIG_VALIDATION_SCHEMA}"
        self.versions = StoredTable(self.spark, f"{folder}/versions", schema)
        self._periods = StoredTable(self.spark, f"{folder}/periods")
        self._seen_files, self._rules = None, None

    @scratch_scope()
    def rules(self) -> EditedRules:
        """Return the rules with all edits applied, cached until new files land. Only new edits are validated."""
        edits = read_landing_folder(self.spark, self.edits_folder, "config_versions")
        if (files := set(edits.inputFiles())) != self._seen_files:
            validated = materialize(
                validate_configs(
                    edits.join(
                        self.versions.read(), "version_id", "left_anti"
                    ).distinct()
                )
            )
            self.versions.append(validated)
            if rejected_count := validated.where("verdict != 'ok'").count():
                _log.warning(
                    "%d invalid edits change nothing; see %s",
                    rejected_count,
                    self.versions.folder,
                )
            self._periods.replace(self._valid_periods())
            self._seen_files, self._rules = files, EditedRules(self._periods.read())
        return self._rules

    def _valid_periods(self) -> DataFrame:
        edits = self.versions.read().join(
            self.originals.select("config_id", "source_id"), "config_id"
        )
        valid_versions = edits.unionByName(
            self.originals, allowMissingColumns=True
        ).where("verdict = 'ok'")
        version_window = Window.partitionBy("config_id").orderBy(
            "valid_from", "version_id"
        )
        return valid_versions.withColumn(
            "valid_to", lead("valid_from").over(version_window)
        )
