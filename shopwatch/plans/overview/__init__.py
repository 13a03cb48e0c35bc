"""Cross-domain plans: the job launcher and a combined alert timeline."""
