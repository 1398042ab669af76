"""The warehouse data model: feeds, table schemas, the calendar and order statuses."""
