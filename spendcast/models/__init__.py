"""Train, tune, persist, apply and explain the spend and purchase models."""
