"""The normalised store: five tables with enforced primary key, foreign key and check constraints."""
