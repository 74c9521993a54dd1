"""Models trained on upload history: success probability, publish delay, seller clusters and volume forecast."""
