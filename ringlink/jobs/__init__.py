"""Idempotent batch jobs: each reads sources or upstream outputs and replaces its own outputs, so reruns are safe."""
