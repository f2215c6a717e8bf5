"""Run plans: which API requests a recorded loader run makes, and for which days."""
