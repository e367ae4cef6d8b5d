"""Monitor runs (audit, upsert, gate) and ready-made jobs over a table folder."""
