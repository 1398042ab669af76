"""The star schema: staging, dimensions, facts and the customer history."""
