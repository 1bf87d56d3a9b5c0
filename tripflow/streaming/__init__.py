"""Structured Streaming jobs that keep warehouse tables up to date.

Trips can arrive weeks late and must all be counted, so no job uses a watermark. State that grows with
trip volume is stored in partitioned tables, and each micro-batch reads only the affected months.
Spark's state store holds only run log steps. Spark may replay a micro-batch after a crash, so every sink
is idempotent.
"""
