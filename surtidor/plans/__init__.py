"""End-to-end dataflows and the job entry points taking (session, folder of landed tables)."""
