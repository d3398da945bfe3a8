"""Multi-step jobs that combine operators with commits to stored tables."""
