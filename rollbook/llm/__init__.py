"""Text preprocessing for language model training: extraction, filtering, mixing and tokenizing."""
