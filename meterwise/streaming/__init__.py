"""Incremental jobs: Structured Streaming ingests (``streams``), day-by-day merges
(``daily``) and the appended batches that both keep their results in (``state_tables``)."""
