"""The ten-table warehouse: data model, cleaning rules, and idempotent, restartable loads."""
