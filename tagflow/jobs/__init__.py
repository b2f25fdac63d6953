"""tagflow.jobs"""
