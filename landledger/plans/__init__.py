"""Multi-step pipelines that build, update and publish the warehouse."""
