"""Pipeline jobs. Each reads tables from a namespace, chains operators and publishes the result."""
