"""ML models trained on offer data, for tasks where static term lists are insufficient."""
