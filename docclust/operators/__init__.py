"""DataFrame operators: features, seeding, assignment, centroid updates and the Lloyd loop."""
