"""Business rules for the film catalog, and the batch jobs that build, load and maintain it."""
