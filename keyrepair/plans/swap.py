"""Swap one table for another with no downtime for readers.

The outgoing data is first registered under a backup name, then the live table is atomically
switched to the incoming data. Files that readers may have open are never moved. Tables that
can't be switched, such as a partitioned catalog table not behind a view, fall back to two renames.
"""

from __future__ import annotations

from dataclasses import dataclass

from keyrepair.sources.tables import SwappableTable


@dataclass(frozen=True)
class TableSwap:
    """A two-step swap that backs up ``live`` as ``kept``, then replaces it with ``incoming``.

    ``incoming`` no longer exists after the swap.
    """

    live: SwappableTable
    incoming: SwappableTable
    kept: SwappableTable

    def keep_outgoing(self) -> None:
        """Step 1: back up ``live`` as ``kept``. An existing backup is never overwritten."""
        if self.kept.exists() or not self.live.exists():
            return
        if self.live.can_switch_to(self.incoming):
            self.kept.point_at(self.live)
        else:
            self.live.rename(self.kept)

    def switch(self) -> None:
        """Step 2: promote ``incoming`` to ``live``."""
        if self.live.exists():
            self.live.take_over(self.incoming)
        else:
            self.incoming.rename(self.live)

    def is_half_done(self) -> bool:
        """Return whether the backup is complete but ``switch`` is pending or was interrupted."""
        if not (self.kept.exists() and self.incoming.exists()):
            return False
        swap_locations = (self.kept.current_folders(), self.incoming.current_folders())
        return not self.live.exists() or self.live.current_folders() in swap_locations
