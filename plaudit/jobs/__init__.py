"""Batch jobs that read from and write to directories. Each has a settings class and a ``run`` function."""
