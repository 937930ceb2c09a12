"""Readers for the site's input tables, each with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyrepair.mapping import Mapping
from keyrepair.plans.installation import Installation
from keyrepair.sources import schemas
from keyrepair.sources.readers import FolderSource
from keyrepair.sources.tables import Table, Warehouse

MAIN = Installation("main_", player_id="player_id")
ANNEX = Installation("annex_", player_id="player_id")
BACKUP_TABLE = "uuid_backup"
WRITE_LOG = "uuid_writes"
LOOKUP_LOG = "lookup_responses"
API_LOG = "api_calls"


class SiteData(FolderSource):
    """Data source for both installations, the main mapping's backup and the main site's logs."""

    def mapping(self, installation: Installation = MAIN) -> Mapping:
        return Mapping(self.read(installation.mapping_table, schemas.MAPPING))

    def backup(self) -> Mapping:
        return Mapping(self.read(BACKUP_TABLE, schemas.MAPPING))

    def players(self, installation: Installation = MAIN) -> DataFrame:
        return self.read(installation.players_table, schemas.PLAYERS)

    def profiles(self, installation: Installation = MAIN) -> DataFrame:
        return self.read(installation.profiles_table, schemas.PROFILES)

    def writes(self) -> DataFrame:
        return self.read(WRITE_LOG, schemas.WRITES)

    def responses(self) -> DataFrame:
        return self.read(LOOKUP_LOG, schemas.RESPONSES)

    def api_calls(self) -> DataFrame:
        return self.read(API_LOG, schemas.API_CALLS)

    def write_stream(self) -> DataFrame:
        return self.stream(WRITE_LOG, schemas.WRITES)

    def response_stream(self) -> DataFrame:
        return self.stream(LOOKUP_LOG, schemas.RESPONSES)

    def live_copy(
        self, warehouse: Warehouse, installation: Installation = MAIN
    ) -> Table:
        """Create a writable copy of an installation's mapping in ``warehouse``."""
        return warehouse.create(
            installation.mapping_table, self.mapping(installation).table
        )
