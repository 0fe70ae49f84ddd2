"""The batch jobs that load the warehouse. Each can be stopped at any point and simply run again."""
