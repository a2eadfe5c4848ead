"""End-to-end batch jobs that compose sources and operators and write their results."""
