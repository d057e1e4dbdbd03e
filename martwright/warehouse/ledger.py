"""Persistent commit log of completed loads."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from martwright.functions.batches import parse_batch_date
from martwright.sources.files import Location

_RECEIPT_FILE = "receipt.json"


@dataclass(frozen=True)
class LoadReceipt:
    """Metadata and row counts for a single load.

    ``delivery`` is the load's sequence number within its table and batch date, and ``content`` is the fingerprint of
    its input rows. ``rejected`` holds row counts by rejection reason and ``stubs`` by parent table. ``last_id`` is the
    highest row id stored. ``rewritten`` lists the tables replaced by a compaction, and ``standalone`` indicates that
    the table was loaded without its parents. ``run`` is the run that committed the load.
    """

    table: str
    batch: str
    delivery: int
    content: str | None = None
    n_inserted: int = 0
    rejected: dict[str, int] = field(default_factory=dict)
    stubs: dict[str, int] = field(default_factory=dict)
    last_id: int | None = None
    rewritten: list[str] = field(default_factory=list)
    standalone: bool = False
    run: int | None = None

    def save(self, folder: Location) -> None:
        (folder / _RECEIPT_FILE).write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def find(cls, folder: Location) -> LoadReceipt | None:
        file = folder / _RECEIPT_FILE
        return cls(**json.loads(file.read_text())) if file.exists() else None


class LoadLedger:
    """Commit log that stores each completed load's receipt in its own ``<sequence>-run-<run>`` folder.

    Opening the ledger starts a new run, numbered one higher than the last run that committed a load.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        entries = folder.children()
        with ThreadPoolExecutor() as pool:
            results = zip(pool.map(LoadReceipt.find, entries), entries, strict=True)
        self.receipts = [
            replace(receipt, run=int(entry.name.split("-")[-1]))
            for receipt, entry in results
            if receipt
        ]
        self._n_entries = len(entries)
        self.run = 1 + max((receipt.run for receipt in self.receipts), default=0)

    def is_outdated(self) -> bool:
        """Return whether another run has committed a load since this ledger was opened."""
        return self.folder.n_children() != self._n_entries

    def find(
        self, table: str, batch: str, delivery: int | None = None
    ) -> LoadReceipt | None:
        """Return the receipt for a delivery, or the first one for the table and batch if ``delivery`` is omitted."""
        return next(
            (
                receipt
                for receipt in self.of_batch(table, batch)
                if delivery in (None, receipt.delivery)
            ),
            None,
        )

    def of_batch(self, table: str, batch: str) -> list[LoadReceipt]:
        """Return the receipts of all deliveries for a table and batch."""
        return [
            receipt
            for receipt in self.receipts
            if (receipt.table, receipt.batch) == (table, batch)
        ]

    def contents(self, table: str) -> dict[str, set[str]]:
        """Return the content fingerprints recorded for each batch of a table."""
        fingerprints: dict[str, set[str]] = {}
        for receipt in self.receipts:
            if receipt.table == table and receipt.content:
                fingerprints.setdefault(receipt.batch, set()).add(receipt.content)
        return fingerprints

    def generation(self, table: str) -> int:
        """Return the number of times the table has been compacted."""
        return sum(table in receipt.rewritten for receipt in self.receipts)

    def record(self, receipt: LoadReceipt, receipt_folder: Location) -> LoadReceipt:
        """Commit a load by moving ``receipt_folder``, which contains its saved receipt, into the ledger."""
        receipt_folder.move_to(self.folder / f"{len(self.receipts):08d}-run-{self.run}")
        self._n_entries += 1
        self.receipts.append(replace(receipt, run=self.run))
        return self.receipts[-1]

    def next_id(self, table: str) -> int:
        """Return the next row id after the highest one stored, without scanning the table."""
        ids = [
            receipt.last_id
            for receipt in self.receipts
            if receipt.table == table and receipt.last_id is not None
        ]
        return max(ids, default=-1) + 1

    def row_count(self, table: str, through: date = date.max) -> int:
        """Count the rows, including stubs, inserted into a table by batches dated on or before ``through``."""
        return sum(
            (
                receipt.n_inserted
                if receipt.table == table
                else receipt.stubs.get(table, 0)
            )
            for receipt in self.receipts
            if (parse_batch_date(receipt.batch) or date.min) <= through
        )
