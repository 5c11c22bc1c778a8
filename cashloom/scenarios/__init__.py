"""What-if scenarios: manual projections and assumed contract renewals applied to baseline data."""
