-- First sign-in blocker per account.
SELECT id, role,
       CASE WHEN is_verified IS NOT TRUE THEN 'unverified'
            WHEN role = 'user_master' AND is_approved_by_super_admin IS NOT TRUE THEN 'awaiting_admin'
            WHEN role = 'user' AND is_approved_by_user_master IS NOT TRUE THEN 'awaiting_master'
            ELSE 'eligible' END AS eligibility
FROM users
