"""DataFrame-to-DataFrame operators: offers, quality, holidays, star schema, pricing, quotes, fetch logs, models."""
