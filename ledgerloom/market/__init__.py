"""Market data shared by all owners: exchange rates, candles and bond schedules."""
