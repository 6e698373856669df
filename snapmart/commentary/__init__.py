"""Market commentary generated by a chat model: prompts, model calls, storage and validation."""
