"""The command-line runner resolves jobs and refuses unknown ones."""

from __future__ import annotations

import pytest

from quakespark.__main__ import resolve
from quakespark.plans import reports


def test_resolves_plan_functions():
    assert resolve("reports.network_hotspots") is reports.network_hotspots


@pytest.mark.parametrize("bad", ["network_hotspots", "reports.nothing_here", "reports."])
def test_rejects_unknown_jobs(bad):
    with pytest.raises(SystemExit):
        resolve(bad)
