"""ATM audit log pipelines: parsing, activity reports, reconciliation and cash demand forecasting."""
