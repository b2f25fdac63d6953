"""tagflow.plans"""
