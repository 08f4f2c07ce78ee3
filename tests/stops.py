"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from jobmart.sources.tables import Table

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stop_at(table: str, method: str):
    """Inject a failure into `method` on the named table and assert that the block raises it."""
    original_method = getattr(Table, method)

    def fail_on_target_table(self, *args, **kwargs):
        if self.layout.name == table:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return original_method(self, *args, **kwargs)

    with patch.object(Table, method, fail_on_target_table), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield
