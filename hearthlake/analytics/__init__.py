"""Reports on the warehouse tables of `hearthlake.plans.facts`, for officials, inspectors, tenants and planners.

By convention, a `requests` argument is the `requests` table, `facts` is `complaint_facts`, and
`lots` is `lot_dimension`.
"""
