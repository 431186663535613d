"""Inputs: notice topics and logs, object stores, and the job configuration."""
