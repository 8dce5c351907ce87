import hypothesis
import pytest

from cellargrade.llm import exchange

# Disable deadlines: example timings are unreliable alongside a busy Spark session.
hypothesis.settings.register_profile("untimed", deadline=None)
hypothesis.settings.load_profile("untimed")


@pytest.fixture
def two_shuffles(monkeypatch):
    """Simulate a huge corpus by giving exchanges more buckets than one shuffle's fan-out limit."""
    monkeypatch.setattr(exchange, "RECORDS_PER_BUCKET", 20_000)
    monkeypatch.setattr(exchange, "FAN_OUT", 6)
