"""Service monitoring: probe cycles with their alerts and reports, and scraped metrics."""
